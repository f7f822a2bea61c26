"""The incremental load: landed catalog and detail responses into games and prize_tiers.

Stages (one lazy plan up to the decided batch, then the writes):

1. Keep one landed response per (fetch_id, pos), decode its body, and join
   it with the valid catalog entries on that key. Each entry that cannot
   yield a game gets its reject reason.
2. Order candidates by their run's ``fetched_at``, the run id and the entry
   position. A candidate is skipped when its game id is stored or an
   earlier candidate with that id was loaded; it is rejected when it breaks
   a rule on its own or its identifier clashes with a stored game or an
   earlier loaded one; otherwise it loads.
3. The order dependence is resolved without a driver loop over rows: the
   decision only depends on the first occurrence of each distinct
   (game id, identifier key) pair, and the greedy choice over those pairs is
   found in rounds, each selecting every pair that comes first among the
   undecided pairs sharing its id or key (exactly the sequential choice).
4. Write the decided batch to staging, number the new tiers after the
   stored maximum in load order, append tiers first and games second under
   one new ``load_id``. Readers see a tier only through its game row with
   the same load id, so each game becomes visible with all its tiers or not
   at all, even if the job stops between the two writes.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwise import schemas
from tierwise.functions.text import cut_to_limit
from tierwise.operators import constraints as C
from tierwise.plans.warehouse import Warehouse
from tierwise.sources import catalog as cat
from tierwise.sources import details as det

LOADED = "loaded"
SKIPPED = "skipped"
REJECTED = "rejected"
CONSTRAINT = "constraint"

ORDER_FIELDS = ["run_fetched_at", "fetch_id", "pos"]


# Order of a streamed load: responses in the order they landed.
LANDED_ORDER = ["landed_at", "response_id"]


def order_key(fields: list[str] = ORDER_FIELDS) -> F.Column:
    return F.struct(*[F.col(c) for c in fields])


def decoded_responses(detail_responses: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    """One decoded row per (fetch_id, pos); the body is kept only where it is a reject.

    Copies go first: they aren't decoded, and the exchange spreads the decoding over all tasks, however few
    parts the landed files can be read in. With ``entries``, there is one row for each of them instead, also
    where no response landed. They meet the bodies where that exchange has put them, as Spark would shuffle
    decoded rows once more for a join.
    """
    landed = detail_responses.dropDuplicates(["fetch_id", "pos"])
    keep = ["fetch_id", "pos", "requested_id", "fetched_at", "landed_at", "status", "_raw"]
    if entries is not None:
        # Merged, as a broadcast of the bodies would leave their decoding to the few tasks that hold entries.
        landed = entries.join(landed.drop("requested_id").hint("merge"), ["fetch_id", "pos"], "left")
        keep += [c for c in entries.columns if c not in keep]
    d = det.decode_details(landed.withColumn("_raw", F.col("body")), keep=keep)
    success = det.is_success(F.col("status"))
    d = d.withColumn("body", F.when(~(success & F.col("accepted")), F.col("_raw")))
    # A load reads none of these, and they would go through its shuffles and checkpoints.
    return d.drop("_raw", "present", "start_text", "rt_source", "rt_path_ok", "rt_nodes")


def entry_details(catalog_fetches: DataFrame, detail_responses: DataFrame) -> DataFrame:
    """Every valid catalog entry with its decoded detail and first failure reason."""
    entries = cat.valid_catalog_entries(catalog_fetches) \
        .select("fetch_id", F.col("fetched_at").alias("run_fetched_at"), "pos",
                F.col("game_id").alias("requested_id"))
    decoded = decoded_responses(detail_responses, entries)
    failed = F.col("response_id").isNull() | ~det.is_success(F.col("status"))
    reason = F.when(failed, F.lit(det.FETCH_FAILED)).otherwise(F.col("detail_reason"))
    return decoded.withColumn("reason", reason).drop("ok", "accepted", "rich_text_ok", "has_tiers", "detail_reason")


def candidates_of(entries: DataFrame, order_fields: list[str] = ORDER_FIELDS) -> DataFrame:
    """Accepted details of valid entries, with the order key and local rule breaks."""
    c = entries.filter(F.col("reason").isNull()).withColumn("amount_printed", F.col("printed"))
    c = c.select("response_id", "fetch_id", "pos", "run_fetched_at", "fetched_at", "landed_at",
                 *schemas.GAME_SCALARS, "tiers").withColumn("order", order_key(order_fields))
    return C.local_violations(c)


@dataclass
class LoadDecision:
    """The outcome of one load before anything is written."""

    entries: DataFrame      # every valid entry with its decoded detail and failure reason
    candidates: DataFrame   # accepted details with outcome and violations
    rejected_runs: DataFrame

    def loaded(self) -> DataFrame:
        return self.candidates.filter(F.col("outcome") == LOADED)

    def entry_outcomes(self) -> DataFrame:
        """Every valid entry of a usable run with its response (null: none landed) and fate."""
        failed = self.entries.filter(F.col("reason").isNotNull()).select(
            "response_id", "fetch_id", "pos", F.when(F.col("reason") != det.FETCH_FAILED, F.col("game_id"))
            .alias("game_id"), F.lit(REJECTED).alias("outcome"), "reason",
            F.array().cast("array<string>").alias("violations"))
        cand = self.candidates.select(
            "response_id", "fetch_id", "pos", "game_id", "outcome",
            F.when(F.col("outcome") == REJECTED, F.lit(CONSTRAINT)).alias("reason"),
            F.when(F.col("outcome") == REJECTED, F.col("violations"))
             .otherwise(F.array().cast("array<string>")).alias("violations"))
        return cand.unionByName(failed)

    def outcomes(self) -> DataFrame:
        """Every valid entry of a usable run, plus one row per rejected run."""
        runs = self.rejected_runs.select(
            "fetch_id", F.lit(None).cast("int").alias("pos"), F.lit(None).cast("long").alias("game_id"),
            F.lit(REJECTED).alias("outcome"), F.col("reject_reason").alias("reason"),
            F.array().cast("array<string>").alias("violations"))
        return self.entry_outcomes().drop("response_id").unionByName(runs)

    def rejects(self) -> DataFrame:
        """Quarantine rows: every rejected run and entry with reason, violations and body."""
        runs = self.rejected_runs.select(
            "fetch_id", F.lit(None).cast("int").alias("pos"),
            F.lit(None).cast("long").alias("requested_id"),
            F.col("reject_reason"), F.array().cast("array<string>").alias("violations"),
            F.lit(None).cast("string").alias("body"))
        failed = self.entries.filter(F.col("reason").isNotNull()).select(
            "fetch_id", "pos", "requested_id", F.col("reason").alias("reject_reason"),
            F.array().cast("array<string>").alias("violations"), "body")
        bodies = self.entries.select("fetch_id", "pos", "requested_id")
        cons = self.candidates.filter(F.col("outcome") == REJECTED).select(
            "fetch_id", "pos", F.lit(CONSTRAINT).alias("reject_reason"), "violations",
            F.lit(None).cast("string").alias("body")).join(bodies, ["fetch_id", "pos"])
        return runs.unionByName(failed).unionByName(cons.select(runs.columns))


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def greedy_first_pairs(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Choose pairs in ``o`` order, skipping any that share ``left`` or ``right`` with a chosen one.

    ``pairs`` holds distinct (left, right) values with a unique, comparable
    ``o``. Each round selects every undecided pair whose ``o`` is the
    smallest among undecided pairs with the same ``left`` and among those
    with the same ``right``; such a pair has no undecided earlier rival, so
    the sequential greedy choice would take it. The neighbours of chosen
    pairs are then dropped. The smallest undecided pair is always chosen, so
    the rounds end; in practice a round or two decides everything. Each
    round is checkpointed to keep the lineage short.
    """
    undecided = _checkpoint(pairs.select(left, right, "o"))
    chosen = []
    while not undecided.isEmpty():
        by_left = undecided.groupBy(left).agg(F.min("o").alias("_ml"))
        by_right = undecided.groupBy(right).agg(F.min("o").alias("_mr"))
        picked = undecided.join(by_left, left).join(by_right, right) \
            .filter((F.col("o") == F.col("_ml")) & (F.col("o") == F.col("_mr"))) \
            .select(left, right, "o")
        picked = _checkpoint(picked)
        chosen.append(picked)
        undecided = _checkpoint(
            undecided.join(picked.select(left).distinct(), left, "left_anti")
            .join(picked.select(right).distinct(), right, "left_anti"))
    if not chosen:
        return pairs.select(left, right, "o").limit(0)
    out = chosen[0]
    for p in chosen[1:]:
        out = out.unionByName(p)
    return out


def decide(candidates: DataFrame, games: DataFrame, skip_stored: bool = True,
           violations_col: str = "local_violations") -> DataFrame:
    """Add ``outcome`` and ``violations`` to candidates (needs ``order``, ``game_id``,
    ``game_identifier`` and ``violations_col``).

    With ``skip_stored`` a stored game id means skipped; without it (direct
    appends) it is a rejection with the ``primary_key`` rule.
    """
    c = C.with_identifier_key(candidates)
    stored = C.with_identifier_key(games.select("game_id", "game_identifier"))
    stored_ids = stored.select("game_id").distinct().withColumn("_stored_id", F.lit(True))
    stored_keys = stored.filter(F.col("ident_key").isNotNull()).groupBy("ident_key") \
        .agg(F.min("game_id").alias("_sk_min"), F.max("game_id").alias("_sk_max"))
    c = c.join(stored_ids, "game_id", "left").join(stored_keys, "ident_key", "left")
    c = c.withColumn("_stored_id", F.coalesce(F.col("_stored_id"), F.lit(False))).withColumn(
        "_stored_clash", F.col("_sk_min").isNotNull()
        & ((F.col("_sk_min") != F.col("game_id")) | (F.col("_sk_max") != F.col("game_id"))))
    c = _checkpoint(c)
    eligible = c.filter(~F.col("_stored_id") & (F.size(violations_col) == 0)
                        & ~F.col("_stored_clash") & F.col("ident_key").isNotNull())
    pairs = eligible.groupBy("game_id", "ident_key").agg(F.min("order").alias("o"))
    chosen = greedy_first_pairs(pairs, "game_id", "ident_key")
    by_id = chosen.select("game_id", F.col("o").alias("_lid_o"))
    by_key = chosen.select("ident_key", F.col("o").alias("_lkey_o"), F.col("game_id").alias("_lkey_gid"))
    d = c.join(by_id, "game_id", "left").join(by_key, "ident_key", "left")
    is_loaded = F.col("_lid_o").isNotNull() & (F.col("_lid_o") == F.col("order"))
    id_taken = F.col("_lid_o").isNotNull() & (F.col("_lid_o") < F.col("order"))
    key_taken = (F.col("_lkey_o").isNotNull() & (F.col("_lkey_o") < F.col("order"))
                 & (F.col("_lkey_gid") != F.col("game_id")))
    ident_clash = F.col("_stored_clash") | key_taken
    if skip_stored:
        outcome = (F.when(F.col("_stored_id") | id_taken, F.lit(SKIPPED))
                   .when(is_loaded, F.lit(LOADED)).otherwise(F.lit(REJECTED)))
        extra = [F.when(ident_clash, F.lit(C.UNIQUE_IDENTIFIER))]
    else:
        outcome = F.when(is_loaded, F.lit(LOADED)).otherwise(F.lit(REJECTED))
        extra = [F.when(ident_clash, F.lit(C.UNIQUE_IDENTIFIER)),
                 F.when(F.col("_stored_id") | id_taken, F.lit("primary_key"))]
    violations = F.array_sort(F.array_distinct(F.concat(
        F.col(violations_col), F.array_compact(F.array(*extra)))))
    helper = [x for x in d.columns if x.startswith("_")]
    return d.withColumn("outcome", outcome).withColumn("violations", violations).drop(*helper)


def plan_load(catalog_fetches: DataFrame, detail_responses: DataFrame, games: DataFrame,
              order_fields: list[str] = ORDER_FIELDS, landed_only: bool = False,
              rejected_runs: DataFrame | None = None) -> LoadDecision:
    """Decide every entry of a load without writing anything.

    With ``landed_only``, entries without a response stay open for a later load. Entries are decided on
    a few narrow columns; names and tiers are joined back only where something reads them.
    """
    entries = entry_details(catalog_fetches, detail_responses)
    if landed_only:
        entries = entries.filter(F.col("response_id").isNotNull())
    entries = _checkpoint(entries)
    candidates = candidates_of(entries, order_fields)
    decided = _checkpoint(decide(candidates.select(
        "fetch_id", "pos", "order", "game_id", "game_identifier", "local_violations"), games)
        .select("fetch_id", "pos", "outcome", "violations"))
    return LoadDecision(entries=entries, candidates=candidates.join(decided, ["fetch_id", "pos"]),
                        rejected_runs=cat.catalog_rejects(catalog_fetches) if rejected_runs is None else rejected_runs)


def stored_values(df: DataFrame) -> DataFrame:
    """Strings over their limit only through trailing spaces are stored cut to the limit."""
    out = df
    for c, n in schemas.GAME_LENGTH_LIMITS.items():
        out = out.withColumn(c, cut_to_limit(F.col(c), n))
    cut_tier = F.transform("tiers", lambda t: t.withField(
        "prize_description", cut_to_limit(t["prize_description"], 100)).withField(
        "type_of_win", cut_to_limit(t["type_of_win"], 50)))
    return out.withColumn("tiers", cut_tier)


def number_in_order(df: DataFrame, order_cols: list[str], start: int) -> DataFrame:
    """Add ``seq`` = start + k for the k-th row (from 1) in ``order_cols`` order.

    A range-partitioned sort spreads the rows over many tasks; each row gets
    ``monotonically_increasing_id`` (partition index and position), and a
    table of per-partition counts, one row per partition and so of bounded
    size, gives each partition its offset. No step puts all rows in one task.
    """
    sorted_ = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols) \
        .withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_mid", F.monotonically_increasing_id())
    sorted_ = _checkpoint(sorted_)
    counts = sorted_.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    out = sorted_.join(F.broadcast(offsets), "_pid").withColumn(
        "seq", F.lit(start) + F.col("_before") + (F.col("_mid") - F.col("_m0")) + 1)
    return out.drop("_pid", "_mid", "_n", "_m0", "_before")


@dataclass
class LoadResult:
    load_id: str
    load_ts: dt.datetime
    decision: LoadDecision
    loaded: DataFrame        # one row per loaded game, as read back from staging
    tiers: DataFrame         # the appended tier rows, as read back


class LoadInterrupted(RuntimeError):
    """Raised by the ``stop_after_tiers`` hook to imitate a job stopped mid-write."""


def run_load(spark: SparkSession, catalog_fetches: DataFrame, detail_responses: DataFrame,
             warehouse: Warehouse, load_ts: dt.datetime | None = None,
             on_error: str = "quarantine", stop_after_tiers: bool = False,
             order_fields: list[str] = ORDER_FIELDS, landed_only: bool = False,
             rejected_runs: DataFrame | None = None,
             before_commit: Callable[[LoadResult], None] | None = None) -> LoadResult:
    """Decide a load, stage it, then append tiers, rejects and games to ``warehouse``.

    The games come last, as their rows make the load count. ``before_commit`` runs just before them.

    ``on_error="quarantine"`` stores every valid game and quarantines the
    rest. ``on_error="fail"`` stores only the games ordered before the first
    constraint reject and then raises, as a stop-at-first-error loader would.
    """
    load_id = f"ld-{uuid.uuid4().hex}"
    load_ts = load_ts or dt.datetime.now(dt.timezone.utc)
    games = warehouse.table("games")
    decision = plan_load(catalog_fetches, detail_responses, games, order_fields, landed_only, rejected_runs)
    loaded = stored_values(decision.loaded())
    first_bad = None
    if on_error == "fail":
        bad = decision.candidates.filter(F.col("outcome") == REJECTED).agg(F.min("order").alias("o")).first()
        first_bad = bad.o if bad and bad.o is not None else None
        if first_bad is not None:
            bound = F.struct(*[F.lit(v).alias(c) for c, v in first_bad.asDict().items()])
            loaded = loaded.filter(F.col("order") < bound.cast(loaded.schema["order"].dataType))
    staged = warehouse.write(f"_staging/{load_id}/games", loaded.select(
        "response_id", "fetch_id", "pos", "run_fetched_at", *schemas.GAME_SCALARS, "tiers",
        F.size("tiers").alias("tier_count"), F.lit(load_id).alias("load_id")))

    stamp = {"created_at": F.lit(load_ts).cast("timestamp"), "updated_at": F.lit(load_ts).cast("timestamp"),
             "load_id": F.lit(load_id)}
    flat = staged.select("run_fetched_at", "fetch_id", "pos", "game_id",
                         F.posexplode("tiers").alias("tier_pos", "t")) \
        .select("run_fetched_at", "fetch_id", "pos", "tier_pos", "game_id",
                *[F.col("t")[c].alias(c) for c in schemas.TIER_FIELDS])
    max_id = warehouse.table("prize_tiers").agg(F.max("prize_tier_id").alias("m")).first().m or 0
    numbered = number_in_order(flat, ["run_fetched_at", "fetch_id", "pos", "tier_pos"], max_id) \
        .withColumnRenamed("seq", "prize_tier_id").withColumns(stamp)
    tiers = warehouse.write(f"_staging/{load_id}/prize_tiers", numbered)
    warehouse.append("prize_tiers", tiers)
    if stop_after_tiers:
        raise LoadInterrupted(load_id)
    rejects = decision.rejects().withColumn("load_id", F.lit(load_id))
    earlier = warehouse.appended("quarantine")
    if earlier is not None:
        seen = earlier.select("fetch_id", "pos", "reject_reason").distinct().alias("e")
        rejects = rejects.alias("r").join(
            seen, (F.col("r.fetch_id") == F.col("e.fetch_id")) & F.col("r.pos").eqNullSafe(F.col("e.pos"))
            & (F.col("r.reject_reason") == F.col("e.reject_reason")), "left_anti")
    rejects.write.mode("append").parquet(warehouse.path("quarantine"))
    result = LoadResult(load_id, load_ts, decision, staged, tiers)
    if before_commit:
        before_commit(result)
    warehouse.append("games", staged.withColumns(stamp))
    if first_bad is not None:
        raise ValueError(f"constraint reject at run order {tuple(first_bad)}; earlier games were stored")
    return result
