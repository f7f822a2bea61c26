"""User maintenance of the stored tables: deletes, id changes and reported tier counts.

Stored tables are never rewritten in place. Each job returns the changed
tables as DataFrames and writes them as new table folders of a
:class:`~tierwise.plans.warehouse.Warehouse`, so a job stopped halfway
leaves the previous tables untouched.

* Deletes cascade from a game to all its prize tiers (committed or not).
* Id changes ("rekeys") move a game and its tiers to a new id. Requests
  apply one at a time in (requested_at, request_id) order; whether a
  request applies depends on the ids that exist after the earlier ones.
* Reported tier counts are merged into the committed tiers: the latest
  valid report per tier wins and the update time only moves when a count
  really changes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.operators import analytics
from tierwise.operators import constraints as C
from tierwise.operators.history import last_value_before
from tierwise.plans.warehouse import Warehouse
from tierwise.session import ensure_checkpoint_dir, stored

DELETE = "delete"
REKEY = "rekey"
UNKNOWN_GAME = "unknown_game"
MISSING_NEW_ID = "missing_new_id"
ID_TAKEN = "id_taken"
UNKNOWN_ACTION = "unknown_action"
UNKNOWN_TIER = "unknown_tier"

COUNTS = ["total_prizes", "paid_prizes", "prizes_remaining"]

# Reference SQL: latest valid report per committed tier (repeated rows once).
LATEST_TIER_UPDATES_SQL = """
WITH vis AS (
  SELECT DISTINCT t.game_id, t.tier_number
  FROM prize_tiers t JOIN games g ON g.game_id = t.game_id AND g.load_id = t.load_id),
u AS (SELECT DISTINCT update_id, updated_at, game_id, tier_number, total_prizes, paid_prizes, prizes_remaining
      FROM tier_updates),
valid AS (
  SELECT u.* FROM u JOIN vis USING (game_id, tier_number)
  WHERE NOT coalesce(u.paid_prizes > u.total_prizes, false)
    AND NOT coalesce(u.prizes_remaining < 0, false)
    AND NOT coalesce(CAST(u.prizes_remaining AS BIGINT)
                     <> CAST(u.total_prizes AS BIGINT) - CAST(u.paid_prizes AS BIGINT), false))
SELECT game_id, tier_number, update_id, updated_at, total_prizes, paid_prizes, prizes_remaining
FROM valid
QUALIFY row_number() OVER (PARTITION BY game_id, tier_number ORDER BY updated_at DESC, update_id DESC) = 1
"""

# Reference SQL: rows removed by delete requests, cascading to every tier of the game.
CASCADE_DELETE_SQL = """
SELECT 'games' AS relation, game_id AS row_id FROM games
WHERE game_id IN (SELECT game_id FROM maintenance_requests WHERE action = 'delete')
UNION ALL
SELECT 'prize_tiers' AS relation, prize_tier_id AS row_id FROM prize_tiers
WHERE game_id IN (SELECT game_id FROM maintenance_requests WHERE action = 'delete')
"""


# --- reported tier counts -----------------------------------------------------------

def tier_update_checks(games: DataFrame, tiers: DataFrame, updates: DataFrame) -> DataFrame:
    """Each distinct update with ``reason``: null when valid, else why it is refused."""
    vis = analytics.visible_prize_tiers(games, tiers).select("game_id", "tier_number") \
        .distinct().withColumn("_known", F.lit(True))
    u = updates.dropDuplicates(["update_id"]).join(vis, ["game_id", "tier_number"], "left")
    broken = C.count_rule_labels(F.col("total_prizes"), F.col("paid_prizes"), F.col("prizes_remaining"))
    reason = (F.when(F.col("_known").isNull(), F.lit(UNKNOWN_TIER))
              .when(F.size(broken) > 0, F.concat_ws(",", broken)))
    return u.withColumn("reason", reason).drop("_known")


def latest_of(updates: DataFrame) -> DataFrame:
    """The report with the greatest (updated_at, update_id) per (game_id, tier_number).

    A plain aggregation over a struct, so it is combined map-side and a tier
    with many reports costs one row per task before the shuffle.
    """
    latest = updates.groupBy("game_id", "tier_number").agg(
        F.max(F.struct("updated_at", "update_id", *COUNTS)).alias("l"))
    return latest.select("game_id", "tier_number", "l.update_id", "l.updated_at",
                         *[F.col(f"l.{c}") for c in COUNTS])


def latest_tier_updates(games: DataFrame, tiers: DataFrame, updates: DataFrame) -> DataFrame:
    """Latest valid reported counts per committed tier; arrival order does not matter."""
    valid = tier_update_checks(games, tiers, updates).filter(F.col("reason").isNull())
    return latest_of(valid)


def touch_updated_at(games: DataFrame, tiers: DataFrame, updates: DataFrame, load_ts) -> DataFrame:
    """Per committed tier with a newer latest report: whether a count changed, and its new time."""
    vis = analytics.visible_prize_tiers(games, tiers)
    latest = latest_tier_updates(games, tiers, updates)
    newer = vis.alias("t").join(latest.alias("u"), ["game_id", "tier_number"]) \
        .filter(F.col("u.updated_at") > F.col("t.updated_at"))
    changed = F.lit(False)
    for c in COUNTS:
        changed = changed | ~F.col(f"t.{c}").eqNullSafe(F.col(f"u.{c}"))
    return newer.select(
        F.col("t.prize_tier_id").alias("prize_tier_id"), changed.alias("changed"),
        F.when(changed, F.lit(load_ts).cast("timestamp")).otherwise(F.col("t.updated_at"))
        .alias("updated_at"))


def merge_tier_counts(games: DataFrame, tiers: DataFrame, updates: DataFrame, load_ts) -> DataFrame:
    """Committed tiers after merging the latest changed counts (all stored columns)."""
    vis = analytics.visible_prize_tiers(games, tiers)
    latest = latest_tier_updates(games, tiers, updates)
    touched = touch_updated_at(games, tiers, updates, load_ts).filter("changed") \
        .select("prize_tier_id")
    new_counts = vis.join(touched, "prize_tier_id", "left_semi") \
        .select("prize_tier_id", "game_id", "tier_number") \
        .join(latest.select("game_id", "tier_number", *[F.col(c).alias(f"_n_{c}") for c in COUNTS]),
              ["game_id", "tier_number"]) \
        .select("prize_tier_id", *[f"_n_{c}" for c in COUNTS])
    merged = vis.join(new_counts.withColumn("_hit", F.lit(True)), "prize_tier_id", "left") \
        .withColumn("_hit", F.coalesce(F.col("_hit"), F.lit(False)))
    merged = merged.withColumns(
        {c: F.when(F.col("_hit"), F.col(f"_n_{c}")).otherwise(F.col(c)) for c in COUNTS})
    merged = merged.withColumn(
        "updated_at", F.when(F.col("_hit"), F.lit(load_ts).cast("timestamp")).otherwise(F.col("updated_at")))
    return merged.select(tiers.columns)


def upsert_tier_counts(games: DataFrame, tiers: DataFrame, updates: DataFrame, load_ts,
                       warehouse: Warehouse) -> DataFrame:
    """Write the merged committed tiers and the refused updates; return the merged tiers.

    Tiers that are not committed (no game row with their load id) are kept
    as they are in the written table, so the merge never drops a row.
    """
    merged = merge_tier_counts(games, tiers, updates, load_ts)
    hidden = tiers.join(merged.select("prize_tier_id"), "prize_tier_id", "left_anti")
    refused = tier_update_checks(games, tiers, updates).filter(F.col("reason").isNotNull())
    warehouse.write("tier_update_quarantine", refused)
    written = warehouse.write("prize_tiers_merged", merged.unionByName(hidden))
    return written.join(games.select("game_id", "load_id"), ["game_id", "load_id"], "left_semi") \
        .select("prize_tier_id", "game_id", "tier_number", *COUNTS, "updated_at")


# --- deletes ---------------------------------------------------------------------------

def cascade_delete(games: DataFrame, tiers: DataFrame, requests: DataFrame):
    """Remove games named by delete requests and all their tiers.

    Returns ``(removed, games_left, tiers_left)``; ``removed`` has one row per
    removed row as (relation, row_id). The request ids are reduced to distinct
    game ids first, so repeated requests change nothing and the joins are
    one-to-one.
    """
    ids = requests.filter(F.col("action") == DELETE).select("game_id").distinct()
    gone_games = games.join(ids, "game_id", "left_semi")
    gone_tiers = tiers.join(ids, "game_id", "left_semi")
    removed = gone_games.select(F.lit("games").alias("relation"), F.col("game_id").alias("row_id")) \
        .unionByName(gone_tiers.select(F.lit("prize_tiers").alias("relation"),
                                       F.col("prize_tier_id").alias("row_id")))
    return removed, games.join(ids, "game_id", "left_anti"), tiers.join(ids, "game_id", "left_anti")


# --- id changes ------------------------------------------------------------------------

def _rekeys(requests: DataFrame) -> DataFrame:
    return requests.filter((F.col("action") == REKEY) & F.col("new_game_id").isNotNull()) \
        .select("request_id", "requested_at", "game_id", "new_game_id")


def next_request(rekeys: DataFrame) -> DataFrame:
    """For each rekey, the first later rekey whose game_id is its new id (``next_id``).

    Built as an ordered carry: every request is an arrival at its new id and
    a departure from its old id; walking each id's rows from the latest
    backwards, an arrival takes the last departure seen, which is the next
    one in time.
    """
    t = F.unix_micros("requested_at")
    arrivals = rekeys.select(F.col("new_game_id").alias("id"), (-t).alias("_t"),
                             (-F.col("request_id")).alias("_r"), F.lit(0).alias("_k"),
                             "request_id", F.lit(None).cast("long").alias("_dep"))
    departures = rekeys.select(F.col("game_id").alias("id"), (-t).alias("_t"),
                               (-F.col("request_id")).alias("_r"), F.lit(1).alias("_k"),
                               "request_id", F.col("request_id").alias("_dep"))
    both = arrivals.unionByName(departures)
    nxt = last_value_before(both, ["id"], ["_t", "_r", "_k"], "_dep", "next_id")
    return nxt.filter(F.col("_k") == 0).select("request_id", "next_id")


def follow_pointers(nodes: DataFrame) -> DataFrame:
    """Pointer doubling over ``(request_id, next_id, hops, last_new)`` until every chain ends.

    Each round replaces a node's pointer by its target's pointer, so a chain
    of length L is resolved in about log2(L) joins. The state is
    checkpointed every round to keep the lineage short.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    state = nodes.checkpoint()
    while not state.filter(F.col("next_id").isNotNull()).isEmpty():
        tgt = state.select(F.col("request_id").alias("next_id"), F.col("next_id").alias("_nn"),
                           F.col("hops").alias("_h"), F.col("last_new").alias("_ln"))
        state = state.join(tgt, "next_id", "left").select(
            "request_id",
            F.col("_nn").alias("next_id"),
            (F.col("hops") + F.coalesce(F.col("_h"), F.lit(0))).alias("hops"),
            F.coalesce(F.col("_ln"), F.col("last_new")).alias("last_new")).checkpoint()
    return state


def resolve_rekey_chains(requests: DataFrame) -> DataFrame:
    """Each start id's final id and number of moves after all rekeys, in order."""
    rk = _rekeys(requests)
    nodes = rk.join(next_request(rk), "request_id").select(
        "request_id", "next_id", F.lit(1).alias("hops"), F.col("new_game_id").alias("last_new"))
    resolved = follow_pointers(nodes)
    order = F.struct("requested_at", "request_id")
    first_out = rk.groupBy("game_id").agg(F.min(order).alias("first_out"))
    first_in = rk.groupBy(F.col("new_game_id").alias("game_id")).agg(F.min(order).alias("first_in"))
    starts = first_out.join(first_in, "game_id", "left") \
        .filter(F.col("first_in").isNull() | (F.col("first_in") >= F.col("first_out"))) \
        .select(F.col("game_id").alias("start_id"), F.col("first_out.request_id").alias("request_id"))
    return starts.join(resolved, "request_id").select(
        "start_id", F.col("last_new").alias("final_id"), F.col("hops").cast("int").alias("hops"))


# --- the ordered request log -------------------------------------------------------

def _events(requests: DataFrame) -> DataFrame:
    """What applied requests do to ids: whether a game has the ``id`` from then on (``present``)."""
    stays = F.coalesce(F.col("game_id") == F.col("new_game_id"), F.lit(False)) & (F.col("action") == REKEY)
    left = requests.select("t", "request_id", F.col("game_id").alias("id"), stays.alias("present"))
    came = requests.filter((F.col("action") == REKEY) & ~stays) \
        .select("t", "request_id", F.col("new_game_id").alias("id"), F.lit(True).alias("present"))
    return left.unionByName(came)


def _first_guess(requests: DataFrame, known: DataFrame) -> DataFrame:
    """Guess that a request applies if its game can be followed back, id change by id change, to a stored one."""
    possible = requests.filter((F.col("action") == DELETE) | F.col("new_game_id").isNotNull())
    rekeys = possible.filter(F.col("action") == REKEY)
    arrivals = rekeys.select(F.col("new_game_id").alias("id"), "t", "request_id", F.lit(1).alias("k"),
                             F.col("request_id").alias("came_by"))
    asked = possible.select(F.col("game_id").alias("id"), "t", "request_id", F.lit(0).alias("k"),
                            F.lit(None).cast("long").alias("came_by"))
    before = last_value_before(arrivals.unionByName(asked), ["id"], ["t", "request_id", "k"], "came_by", "next_id").filter("k = 0")
    nodes = before.join(known, "id", "left").select(
        "request_id", F.when(F.col("known").isNull(), F.col("next_id")).alias("next_id"), F.lit(1).alias("hops"),
        F.coalesce("known", F.lit(False)).alias("last_new"))
    return follow_pointers(nodes).select("request_id", F.col("last_new").alias("applied"))


def settle_requests(requests: DataFrame, games: DataFrame) -> DataFrame:
    """Each request with ``applied`` and the ``reason`` it is refused, as if they were taken one at a time.

    Whether a request applies depends on the ids that earlier ones leave. All are guessed at first; then each
    round decides every request again from the latest earlier ones on its ids that count as applied. Fates
    that follow from right ones are right, so the rounds end with those of the ordered log, usually after two
    or three. Only a long run of requests that overturn each other one by one takes a round for each. No step
    gathers the requests of one game or of linked games in a task.
    """
    requests = stored(requests.select("request_id", F.unix_micros("requested_at").alias("t"), "action", "game_id", "new_game_id"),
                      "requests")
    known = stored(games.select(F.col("game_id").alias("id")).distinct().withColumn("known", F.lit(True)), "known-ids")
    valid = requests.filter((F.col("action") == DELETE) | (F.col("action") == REKEY) & F.col("new_game_id").isNotNull())
    asks = valid.select("t", "request_id", F.col("game_id").alias("id"), F.lit(0).alias("k")) \
        .unionByName(valid.filter((F.col("action") == REKEY) & (F.col("new_game_id") != F.col("game_id"))).select(
            "t", "request_id", F.col("new_game_id").alias("id"), F.lit(1).alias("k")))
    guess = stored(_first_guess(valid, known), "request-fates")
    while True:
        events = _events(valid.join(guess.filter("applied").select("request_id"), "request_id", "left_semi"))
        rows = asks.withColumn("present", F.lit(None).cast("boolean")).unionByName(events.withColumn("k", F.lit(2)))
        found = last_value_before(rows, ["id"], ["t", "request_id", "k"], "present", "was").filter("k < 2") \
            .join(known, "id", "left").withColumn("was", F.coalesce("was", "known", F.lit(False)))
        sides = found.groupBy("request_id").agg(F.max(F.when(F.col("k") == 0, F.col("was"))).alias("has_game"),
                                                F.coalesce(F.max(F.when(F.col("k") == 1, F.col("was"))), F.lit(False)).alias("taken"))
        fates = stored(sides.join(guess.withColumnRenamed("applied", "guessed"), "request_id").select(
            "request_id", "has_game", "taken", "guessed", (F.col("has_game") & ~F.col("taken")).alias("applied")), "request-fates")
        if fates.filter("applied != guessed").isEmpty():
            break
        guess = fates.select("request_id", "applied")
    reason = (F.when(~F.col("action").isin(DELETE, REKEY), F.lit(UNKNOWN_ACTION))
              .when((F.col("action") == REKEY) & F.col("new_game_id").isNull(), F.lit(MISSING_NEW_ID))
              .when(~F.col("has_game"), F.lit(UNKNOWN_GAME)).when(F.col("taken"), F.lit(ID_TAKEN)))
    return requests.join(fates.select("request_id", "has_game", "taken", "applied"), "request_id", "left") \
        .withColumn("applied", F.coalesce("applied", F.lit(False))).withColumn("reason", reason).drop("has_game", "taken")


def final_ids(applied: DataFrame) -> DataFrame:
    """Where the rows under each id end up after applied requests: ``orig_id``, ``final_id`` (null: deleted).

    Rows leave an id with the first applied request on it and go on with the next one on their new id.
    """
    moves = applied.select("request_id", "t", "game_id", F.when(F.col("action") == REKEY, F.col("new_game_id")).alias("new_game_id"))
    following = next_request(moves.withColumn("requested_at", F.timestamp_micros("t")))
    nodes = moves.join(following, "request_id").select(
        "request_id", "next_id", F.lit(1).alias("hops"), F.struct(F.col("new_game_id").alias("id")).alias("last_new"))
    first = moves.groupBy("game_id").agg(F.min(F.struct("t", "request_id"))["request_id"].alias("request_id"))
    return first.join(follow_pointers(nodes), "request_id").select(
        F.col("game_id").alias("orig_id"), F.col("last_new.id").alias("final_id")) \
        .filter(F.col("final_id").isNull() | (F.col("final_id") != F.col("orig_id")))


@dataclass
class Applied:
    fates: DataFrame         # request_id, applied, reason
    id_map: DataFrame        # orig_id, final_id (null when deleted)
    tier_map: DataFrame      # the same for tiers, those without a game included
    games: DataFrame         # games after the requests
    tiers: DataFrame         # prize tiers after the requests


def apply_requests(games: DataFrame, tiers: DataFrame, requests: DataFrame) -> Applied:
    """Apply the request log in order with cascades.

    Requests are settled in rounds (see :func:`settle_requests`); games and tiers are then rewritten with
    joins on the ids that changed. Tiers follow the id they have, also those that had no game before.
    """
    settled = stored(settle_requests(requests, games), "settled-requests")
    fates = settled.select("request_id", "applied", "reason")
    tier_map = stored(final_ids(settled.filter("applied")), "final-ids")
    id_map = tier_map.join(games.select(F.col("game_id").alias("orig_id")), "orig_id", "left_semi")
    named = lambda ids: ids.withColumnRenamed("orig_id", "game_id").withColumn("_named", F.lit(True))
    # A game named in the map is deleted when its final id is null.
    keep = F.col("_named").isNull() | F.col("final_id").isNotNull()
    g = games.join(named(id_map), "game_id", "left")
    new_games = g.filter(keep).withColumn("game_id", F.coalesce("final_id", "game_id")) \
        .select(games.columns)
    t = tiers.join(named(tier_map), "game_id", "left")
    new_tiers = t.filter(keep).withColumn("game_id", F.coalesce("final_id", "game_id")) \
        .select(tiers.columns)
    return Applied(fates, id_map, tier_map, new_games, new_tiers)


def cascade_rekey(games: DataFrame, tiers: DataFrame, requests: DataFrame) -> Applied:
    """Apply only the rekey requests, in order; tiers follow their game."""
    return apply_requests(games, tiers, requests.filter(F.col("action") == REKEY))


def moved_games(applied: Applied, tiers: DataFrame) -> DataFrame:
    """One row per game whose id changed: old id, final id and tiers that followed."""
    moved = applied.id_map.filter(F.col("final_id").isNotNull())
    counts = tiers.groupBy("game_id").agg(F.count(F.lit(1)).alias("n")) \
        .join(applied.tier_map.withColumnRenamed("final_id", "_to"), F.col("game_id") == F.col("orig_id")) \
        .groupBy("_to").agg(F.sum("n").alias("tiers_moved"))
    return moved.join(counts, moved["final_id"] == counts["_to"], "left").select(
        F.col("orig_id").alias("old_id"), F.col("final_id").alias("new_id"),
        F.coalesce("tiers_moved", F.lit(0)).cast("long").alias("tiers_moved"))


def unique_ids_hold(games: DataFrame) -> bool:
    """Recheck after a rewrite that no game id is used twice."""
    return games.groupBy("game_id").count().filter(F.col("count") > 1).isEmpty()


def write_tables(applied: Applied, warehouse: Warehouse, label: str) -> Applied:
    """Write the rewritten games and tiers as new folders; return them read back."""
    g = warehouse.write(f"games_{label}", applied.games)
    if not unique_ids_hold(g):
        raise ValueError("a game id is used twice after the requests")
    t = warehouse.write(f"prize_tiers_{label}", applied.tiers)
    return Applied(applied.fates, applied.id_map, applied.tier_map, g, t)

