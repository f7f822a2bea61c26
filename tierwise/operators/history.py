"""Fetch history: every fetched tier count kept as a snapshot, and reports over it.

A loaded game is never refreshed, so the stored tables hold only the first
load's counts. The landed detail responses hold every later fetch, and these
operators read them as a time series per (game, tier).

Hot keys: one game may hold a large share of all snapshots. Predecessors are
therefore found with :func:`with_previous`, which range-partitions on the key
and the time order so a hot key spreads over many tasks, instead of a window
partitioned by the key alone. Per-game summaries are plain aggregations,
which Spark combines map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwise.functions import numbers
from tierwise.operators import constraints as C
from tierwise.session import ensure_checkpoint_dir
from tierwise.sources import catalog as cat
from tierwise.sources import details as det


def _checkpointed(df: DataFrame) -> DataFrame:
    """``df`` checkpointed to the shared folder.

    The range-partitioned helpers below read their input several times (to
    sample range bounds, for the rows and for the per-partition tails);
    checkpointing once keeps an expensive input, such as decoded JSON, from
    being recomputed for each read.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _ranged(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` sorted into ranges of ``columns``, with each row's partition fixed in ``_pid``.

    Every reader of an exchange by range may sample other borders, so the
    partition is checkpointed with the row before any branch reads it.
    """
    return _checkpointed(_checkpointed(df).repartitionByRange(*columns)
                         .withColumn("_pid", F.spark_partition_id()))


def with_previous(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                  prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + v`` for each value: the value of the previous row of the same key.

    Rows are range-partitioned on ``keys + order``, which sorts them globally
    and cuts a key holding many rows into several partitions. Within a
    partition the previous row comes from a window over (partition, key);
    the first row of a key in a partition takes the last row of the same key
    in the preceding partition, found from a small table with one row per
    (partition, key).
    """
    ranged = _ranged(df, keys + order)
    w = Window.partitionBy("_pid", *keys).orderBy(*order)
    local = ranged.withColumns({f"{prefix}{v}": F.lag(v).over(w) for v in values}) \
        .withColumn("_first", F.row_number().over(w) == 1)
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(v).alias(f"_v{i}") for i, v in enumerate(values)])
    last = ranged.groupBy("_pid", *keys).agg(F.max(packed).alias("_last"))
    bw = Window.partitionBy(*keys).orderBy("_pid")
    carry = last.withColumn("_carry", F.lag("_last").over(bw)).select("_pid", *keys, "_carry")
    firsts = local.filter(F.col("_first")).join(carry, ["_pid", *keys], "left")
    firsts = firsts.withColumns({f"{prefix}{v}": F.col("_carry")[f"_v{i}"]
                                 for i, v in enumerate(values)}).drop("_carry")
    rest = local.filter(~F.col("_first"))
    return firsts.unionByName(rest).drop("_pid", "_first")


def last_value_before(df: DataFrame, keys: list[str], order: list[str], value: str,
                      out: str) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among earlier rows of the same key.

    Same layout as :func:`with_previous`: rows are range-partitioned on
    ``keys + order``; inside a partition a running window finds the answer,
    and rows with none there take the last non-null value of the same key in
    earlier partitions, from a small table with one row per (partition, key).
    """
    ranged = _ranged(df, keys + order)
    w = Window.partitionBy("_pid", *keys).orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn(out, F.last(value, ignorenulls=True).over(w))
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.col(value).alias("_v"))
    tail = ranged.filter(F.col(value).isNotNull()).groupBy("_pid", *keys) \
        .agg(F.max(packed)["_v"].alias("_tail"))
    bw = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # Partitions with no non-null value of a key have no carry row; they take
    # the carry of the nearest earlier partition that has one.
    present = ranged.select("_pid", *keys).distinct() \
        .join(tail.select("_pid", *keys, "_tail"), ["_pid", *keys], "left")
    carry = present.withColumn("_carry", F.last("_tail", ignorenulls=True).over(bw)) \
        .select("_pid", *keys, "_carry")
    return local.join(carry, ["_pid", *keys], "left") \
        .withColumn(out, F.coalesce(F.col(out), F.col("_carry"))).drop("_pid", "_carry")


def nearest_values(df: DataFrame, keys: list[str], order: list[str], value: str,
                   before: str, after: str) -> DataFrame:
    """Add ``before`` and ``after``: the nearest non-null ``value`` among earlier and later rows of the same key.

    Same layout as :func:`with_previous`; both directions read one exchange by range. Rows with no value on a
    side within their partition take the nearest one of the same key from the partitions beyond.
    """
    ranged = _ranged(df, keys + order)
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.col(value).alias("_v"))
    given = F.when(F.col(value).isNotNull(), packed)
    ends = ranged.groupBy("_pid", *keys).agg(F.min(given)["_v"].alias("_head"), F.max(given)["_v"].alias("_tail"))
    out, carries = ranged, ends
    for name, end, way in ((before, "_tail", F.asc), (after, "_head", F.desc)):
        rows = Window.partitionBy("_pid", *keys).orderBy(*map(way, order)).rowsBetween(Window.unboundedPreceding, -1)
        parts = Window.partitionBy(*keys).orderBy(way("_pid")).rowsBetween(Window.unboundedPreceding, -1)
        out = out.withColumn(name, F.last(value, ignorenulls=True).over(rows))
        carries = carries.withColumn(f"_carry{end}", F.last(end, ignorenulls=True).over(parts))
    return out.join(carries, ["_pid", *keys], "left").withColumns({
        before: F.coalesce(before, "_carry_tail"), after: F.coalesce(after, "_carry_head")}) \
        .drop("_pid", "_head", "_tail", "_carry_head", "_carry_tail")


def snapshots(detail_responses: DataFrame, unique_tiers_only: bool = False,
              keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per tier of every accepted detail, at its response's fetch time.

    Repeated response rows count once. With ``unique_tiers_only``, details
    that list a tier number twice are left out, since their tiers cannot be
    matched to a previous fetch. ``keep`` names columns of the detail to carry along.
    """
    acc = det.accepted_details(det.successful_responses(detail_responses), keep=["fetched_at"])
    if unique_tiers_only:
        acc = acc.filter(F.size(C.repeated_tier_numbers()) == 0)
    return det.flatten_tiers(acc, keep=["fetched_at", *keep]).select(
        "response_id", "tier_pos", "game_id", "fetched_at", "tier_number",
        "total_prizes", "paid_prizes", "prizes_remaining", *keep)


def claims_between_snapshots(snaps: DataFrame) -> DataFrame:
    """Prizes claimed in each tier since the previous fetch of the same game and tier."""
    prev = with_previous(snaps, ["game_id", "tier_number"], ["fetched_at", "response_id"],
                         ["response_id", "paid_prizes", "total_prizes"])
    return prev.filter(F.col("prev_response_id").isNotNull()).withColumn(
        "claimed", F.col("paid_prizes").cast("long") - F.col("prev_paid_prizes").cast("long"))


def prizes_claimed_between_snapshots(detail_responses: DataFrame) -> DataFrame:
    c = claims_between_snapshots(snapshots(detail_responses, unique_tiers_only=True))
    return c.select("game_id", "tier_number", "response_id", "fetched_at", "prev_response_id", "claimed")


def utc_day(ts: F.Column) -> F.Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def daily_claims(claims: DataFrame) -> DataFrame:
    return claims.groupBy("game_id", utc_day(F.col("fetched_at")).alias("day")) \
        .agg(F.sum("claimed").alias("claimed"))


def daily_claims_per_game(detail_responses: DataFrame) -> DataFrame:
    return daily_claims(claims_between_snapshots(snapshots(detail_responses, unique_tiers_only=True)))


def snapshot_count_regressions(detail_responses: DataFrame) -> DataFrame:
    """Fetches where a tier's paid count went down or its total changed."""
    c = claims_between_snapshots(snapshots(detail_responses, unique_tiers_only=True))
    rules = F.array_compact(F.array(
        F.when(F.col("paid_prizes") < F.col("prev_paid_prizes"), F.lit("paid_decreased")),
        F.when(F.col("total_prizes") != F.col("prev_total_prizes"), F.lit("total_changed"))))
    return c.select("game_id", "tier_number", "response_id", F.explode(rules).alias("rule"))


def top_prize_claimed_out(detail_responses: DataFrame) -> DataFrame:
    """When each game's top prizes were first seen all claimed, and how many remain now."""
    top = snapshots(detail_responses).filter(F.col("tier_number") == 1)
    return top.groupBy("game_id").agg(
        F.min(F.when(F.col("prizes_remaining") <= 0, F.col("fetched_at"))).alias("claimed_out_at"),
        F.max(F.struct("fetched_at", "response_id", "tier_pos", "prizes_remaining"))
        ["prizes_remaining"].alias("last_remaining"))


def latest_detail_per_game(detail_responses: DataFrame) -> DataFrame:
    """Each game's most recent accepted detail (ties to the larger response id)."""
    acc = det.accepted_details(det.successful_responses(detail_responses), keep=["fetched_at"])
    latest = acc.groupBy("game_id").agg(F.max(F.struct(
        "fetched_at", "response_id", "amount_printed", F.size("tiers").alias("tier_count"))).alias("l"))
    return latest.select("game_id", "l.response_id", "l.fetched_at", "l.amount_printed", "l.tier_count")


def forecast_prizes_remaining(detail_responses: DataFrame, games: DataFrame,
                              horizon_days: int = 30) -> DataFrame:
    """Forecast each active game's remaining prizes and sell-out time from its fetches.

    A game is active when it is stored and its latest fetch still shows
    prizes remaining. Each fetch gives the game's total remaining prizes (a
    sum inside the row); a least-squares line through (time, remaining) per
    game, from the ``regr_*`` aggregates, gives the claim rate. The forecast
    is the remaining count after ``horizon_days`` at that rate (never below
    zero) and the time the count would reach zero. All three are null when the
    game shows no claims to speak of, under a thousandth of a prize a day; the
    time is null too when it lies over a century ahead.
    """
    acc = det.accepted_details(det.successful_responses(detail_responses), keep=["fetched_at"])
    per_fetch = acc.select(
        "game_id", "response_id", "fetched_at",
        F.aggregate("tiers", F.lit(0).cast("long"),
                    lambda s, t: s + F.coalesce(t["prizes_remaining"].cast("long"), F.lit(0))).alias("remaining"))
    secs = F.unix_micros("fetched_at") / 1_000_000.0
    fit = per_fetch.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.regr_slope(F.col("remaining").cast("double"), secs).alias("_slope"),
        F.max(F.struct("fetched_at", "response_id", "remaining")).alias("_last"))
    rate = -F.col("_slope") * 86400.0
    active = fit.join(games.select("game_id"), "game_id", "left_semi") \
        .filter(F.col("_last.remaining") > 0)
    claims_per_day = F.when(rate >= 0.001, rate)
    forecast = F.greatest(F.lit(0.0), F.col("_last.remaining") - claims_per_day * horizon_days)
    sellout_secs = F.col("_last.remaining") / claims_per_day * 86400.0
    century = 100 * 365.25 * 86400
    sellout_secs = F.when(sellout_secs <= century, F.least(sellout_secs, F.lit(century)))
    return active.select(
        "game_id", "fetches",
        F.col("_last.fetched_at").alias("last_fetched_at"),
        F.col("_last.remaining").alias("last_remaining"),
        F.round(claims_per_day, 3).alias("claims_per_day"),
        F.round(forecast).cast("long").alias("forecast_remaining"),
        F.timestamp_seconds(F.unix_seconds(F.col("_last.fetched_at")) + sellout_secs.cast("long"))
        .alias("sellout_at"),
    )


def claims_per_ticket_price(detail_responses: DataFrame) -> DataFrame:
    """Prizes claimed per day over all games of a ticket price, at the price of the time."""
    c = claims_between_snapshots(snapshots(detail_responses, unique_tiers_only=True, keep=("ticket_cost",)))
    return c.groupBy(F.coalesce("ticket_cost", F.lit(0)).alias("ticket_cost"),
                     utc_day(F.col("fetched_at")).alias("day")) \
        .agg(F.sum("claimed").alias("claimed"), F.countDistinct("game_id").alias("game_count"))


def compacted_history(snaps: DataFrame) -> DataFrame:
    """One row for each stretch of consecutive snapshots of a tier with equal counts."""
    keys, order = ["game_id", "tier_number"], ["fetched_at", "response_id"]
    counts = ["total_prizes", "paid_prizes", "prizes_remaining"]
    prev = with_previous(snaps, keys, order, ["response_id", *counts])
    same = F.col("prev_response_id").isNotNull()
    for c in counts:
        same = same & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    begun = prev.select(*keys, *order, *counts, F.when(~same, F.struct(*order)).alias("begin"))
    in_stretch = last_value_before(begun, keys, order, "begin", "earlier")
    return in_stretch.groupBy(*keys, F.coalesce("begin", "earlier").alias("begin")).agg(
        F.max("fetched_at").alias("last_seen_at"), F.count(F.lit(1)).alias("snapshot_count"),
        *[F.first(c).alias(c) for c in counts]).select(
        *keys, F.col("begin.response_id").alias("first_response_id"), F.col("begin.fetched_at").alias("first_seen_at"),
        "last_seen_at", "snapshot_count", *counts)


def monthly_prize_history(detail_responses: DataFrame) -> DataFrame:
    """Each game's prize sums at the end of every month from its first fetch to its last."""
    acc = det.accepted_details(det.successful_responses(detail_responses), keep=["fetched_at"]) \
        .filter(F.size(C.repeated_tier_numbers()) == 0)
    total = lambda c: F.aggregate("tiers", F.lit(0).cast("long"),
                                  lambda s, t: s + F.coalesce(t[c].cast("long"), F.lit(0))).alias(c)
    # One row per game and month is left before the window, however often a game was fetched.
    ends = acc.select("game_id", F.trunc(utc_day(F.col("fetched_at")), "month").alias("month"), F.struct(
        "fetched_at", "response_id", *map(total, ["total_prizes", "paid_prizes", "prizes_remaining"])).alias("d")) \
        .groupBy("game_id", "month").agg(F.max("d").alias("d")).select("game_id", "month", "d.*")
    following = F.lead("month").over(Window.partitionBy("game_id").orderBy("month"))
    months = F.sequence("month", F.coalesce(F.add_months("following", -1), "month"), F.expr("interval 1 month"))
    filled = ends.withColumn("following", following).withColumn("month", F.explode(months))
    return filled.select("game_id", "month", "response_id", "total_prizes", "paid_prizes", "prizes_remaining",
                         numbers.ratio(F.col("paid_prizes"), F.col("total_prizes"), 4).alias("percent_tickets_sold"))


def stale_games(catalog_fetches: DataFrame, detail_responses: DataFrame, games: DataFrame,
                max_age_days: int = 30, as_of: dt.datetime | None = None) -> DataFrame:
    """Stored games whose latest usable fetch is older than ``max_age_days`` at ``as_of``.

    ``as_of`` is the latest catalog request by default, so that a complete stop of
    the detail feed shows. ``last_listed_at`` tells a dropped feed from a game
    that left the catalog.
    """
    if as_of is None:
        now = F.timestamp_micros(F.lit(catalog_fetches.agg(F.max(F.unix_micros("fetched_at"))).first()[0]))
    else:
        now = F.lit(as_of)
    fetched = latest_detail_per_game(detail_responses).select("game_id", F.col("fetched_at").alias("last_fetched_at"))
    listed = cat.valid_catalog_entries(catalog_fetches).groupBy("game_id").agg(F.max("fetched_at").alias("last_listed_at"))
    oldest = now - F.make_dt_interval(hours=F.lit(24 * max_age_days))
    return games.select("game_id", "game_name").join(fetched, "game_id", "left") \
        .filter(F.col("last_fetched_at").isNull() | (F.col("last_fetched_at") < oldest)) \
        .join(listed, "game_id", "left").select("game_id", "game_name", "last_fetched_at", "last_listed_at")


def reconcile_tier_counts(detail_responses: DataFrame, tier_updates: DataFrame) -> DataFrame:
    """Hold each separately reported tier count against the fetches just before and after it.

    Claims only grow, so ``paid_prizes`` should lie between those of its neighbours, and ``total_prizes``
    should be that of one of them. A fetch at the very time of a report counts as before it.
    """
    keys, counts = ["game_id", "tier_number"], ["total_prizes", "paid_prizes"]
    snaps = snapshots(detail_responses, unique_tiers_only=True).select(
        *keys, F.col("fetched_at").alias("at"), F.lit(0).alias("kind"), F.col("response_id").alias("id"),
        F.struct("response_id", *counts).alias("snapshot"), *counts)
    reports = tier_updates.dropDuplicates(["update_id"]).select(
        *keys, F.col("updated_at").alias("at"), F.lit(1).alias("kind"), F.col("update_id").alias("id"),
        F.lit(None).cast(snaps.schema["snapshot"].dataType).alias("snapshot"), *counts)
    held = nearest_values(snaps.unionByName(reports), keys, ["at", "kind", "id"], "snapshot", "before", "after") \
        .filter("kind = 1")
    same_total = F.lit(False)
    for side in ("before", "after"):
        same_total = same_total | F.coalesce(F.col("total_prizes") == F.col(side)["total_prizes"], F.lit(False))
    verdict = (F.when(F.col("before").isNull() & F.col("after").isNull(), "no_snapshot")
               .when(~same_total, "total_differs")
               .when(F.col("paid_prizes") < F.col("before.paid_prizes"), "paid_too_low")
               .when(F.col("paid_prizes") > F.col("after.paid_prizes"), "paid_too_high")
               .otherwise("agrees"))
    return held.select(F.col("id").alias("update_id"), *keys, F.col("before.response_id").alias("before_response_id"),
                       F.col("after.response_id").alias("after_response_id"), verdict.alias("verdict"))


def daily_odds_ranking(catalog_fetches: DataFrame, detail_responses: DataFrame) -> DataFrame:
    """Each day's listed games ranked by the odds that their details up to that day allow to estimate.

    Details are first cut down to one row for each game and day, so a game that is fetched very often costs
    no more in the window than any other. ``amount_printed`` is the last one known.
    """
    acc = det.accepted_details(det.successful_responses(detail_responses), keep=["fetched_at"]) \
        .filter(F.size(C.repeated_tier_numbers()) == 0)
    total = lambda c: F.aggregate("tiers", F.lit(0).cast("long"),
                                  lambda s, t: s + F.coalesce(t[c].cast("long"), F.lit(0))).alias(c)
    fetches = acc.select("game_id", utc_day(F.col("fetched_at")).alias("day"), F.struct(
        "fetched_at", "response_id", "game_name", *map(total, ["total_prizes", "paid_prizes", "prizes_remaining"])).alias("d"),
        F.when(F.col("amount_printed").isNotNull(), F.struct("fetched_at", "response_id", "amount_printed")).alias("p")) \
        .groupBy("game_id", "day").agg(F.max("d").alias("d"), F.max("p").alias("p"))
    listed = cat.valid_catalog_entries(catalog_fetches).select(
        F.col("game_id").cast("long").alias("game_id"), utc_day(F.col("fetched_at")).alias("day"), F.lit(True).alias("listed")).distinct()
    so_far = Window.partitionBy("game_id").orderBy("day")
    known = fetches.join(listed, ["game_id", "day"], "full").withColumns(
        {c: F.last(c, ignorenulls=True).over(so_far) for c in ("d", "p")}) \
        .filter(F.col("listed") & F.col("d").isNotNull()).select("day", "game_id", "d.*", "p.amount_printed")
    left = F.when(F.col("total_prizes") != 0, F.col("amount_printed").cast("long") - F.col("paid_prizes"))
    odds = known.withColumn("estimated_new_odds", numbers.ratio(F.col("prizes_remaining"), left, 4))
    best = Window.partitionBy("day").orderBy(F.desc_nulls_last("estimated_new_odds"), "game_id")
    return odds.select("day", "game_id", "response_id", "game_name", "amount_printed", "estimated_new_odds",
                       F.row_number().over(best).alias("odds_rank"))


SNAPSHOT_COLUMNS = ["response_id", "tier_pos", "game_id", "fetched_at", "tier_number",
                    "total_prizes", "paid_prizes", "prizes_remaining"]


def append_snapshots(snaps: DataFrame, history_path: str) -> DataFrame:
    """Append snapshots not yet in the history table at ``history_path``; return the table.

    Snapshots are keyed by (response_id, tier_pos), so a rerun or a restart
    after a stop adds nothing twice.
    """
    spark = snaps.sparkSession
    try:
        existing = spark.read.parquet(history_path).select("response_id", "tier_pos")
        new = snaps.join(existing, ["response_id", "tier_pos"], "left_anti")
    except AnalysisException:
        new = snaps
    new.select(SNAPSHOT_COLUMNS).write.mode("append").parquet(history_path)
    return spark.read.parquet(history_path)
