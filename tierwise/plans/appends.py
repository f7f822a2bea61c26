"""Direct appends of games or tiers, and the reports a load leaves behind."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise import schemas
from tierwise.functions.text import cut_to_limit
from tierwise.operators import analytics as A
from tierwise.operators import constraints as C
from tierwise.plans import load as L
from tierwise.plans.warehouse import Warehouse


def new_games(candidates: DataFrame, games: DataFrame) -> DataFrame:
    """First candidate per unseen game id, in run order (no rule is checked)."""
    unseen = candidates.join(games.select("game_id"), "game_id", "left_anti")
    first = unseen.groupBy("game_id").agg(F.min("order").alias("order"))
    return unseen.join(first, ["game_id", "order"], "left_semi").select("game_id", "response_id", "fetch_id", "pos")


def game_exists(accepted: DataFrame, games: DataFrame) -> DataFrame:
    """Whether each accepted detail's game id is already stored."""
    ids = games.select("game_id").distinct().withColumn("stored", F.lit(True))
    return accepted.join(ids, "game_id", "left").select(
        "response_id", "game_id", F.coalesce(F.col("stored"), F.lit(False)).alias("stored"))


def reject_reason_counts(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(F.col("outcome") == L.REJECTED).groupBy("fetch_id", "reason") \
        .agg(F.count(F.lit(1)).alias("reject_count"))


def load_visibility(result: L.LoadResult, warehouse: Warehouse) -> DataFrame:
    """For every candidate that reached the checks: is its game and are its tiers visible?"""
    games = warehouse.table("games")
    tiers = A.visible_prize_tiers(games, warehouse.table("prize_tiers"))
    mine_g = games.filter(F.col("load_id") == result.load_id).select("game_id").withColumn("visible_game", F.lit(True))
    mine_t = tiers.filter(F.col("load_id") == result.load_id).groupBy("game_id") \
        .agg(F.count(F.lit(1)).cast("int").alias("visible_tiers"))
    checked = result.decision.candidates.filter(F.col("outcome").isin(L.LOADED, L.REJECTED))
    out = checked.select("fetch_id", "pos", "game_id", "outcome")
    loaded_ids = out.filter(F.col("outcome") == L.LOADED).select("game_id", F.lit(True).alias("_mine"))
    out = out.join(loaded_ids, "game_id", "left").join(mine_g, "game_id", "left").join(mine_t, "game_id", "left")
    mine = F.coalesce(F.col("_mine") & (F.col("outcome") == L.LOADED), F.lit(False))
    return out.select(
        "fetch_id", "pos", "game_id",
        (mine & F.coalesce(F.col("visible_game"), F.lit(False))).alias("visible_game"),
        F.when(mine, F.coalesce(F.col("visible_tiers"), F.lit(0))).otherwise(F.lit(0)).alias("visible_tiers"))


def audit_stamps(result: L.LoadResult) -> DataFrame:
    games = result.loaded.select(F.lit("games").alias("relation"), "game_id",
                                 F.lit(None).cast("int").alias("tier_number"))
    tiers = result.tiers.select(F.lit("prize_tiers").alias("relation"), "game_id", "tier_number")
    ts = F.lit(result.load_ts).cast("timestamp")
    return games.unionByName(tiers).withColumns({"created_at": ts, "updated_at": ts})


GAME_ONLY_RULES = "game_violations"


def append_games(spark: SparkSession, candidates: DataFrame, warehouse: Warehouse,
                 load_ts: dt.datetime | None = None) -> DataFrame:
    """Append candidate games directly, refusing any that break a game rule.

    Refused: null or over-long game fields, an id already stored or appended
    earlier in run order, or an identifier equal to a stored or earlier
    appended game's. Tiers are not written. Returns the appended rows.
    """
    game_rules = F.array_sort(F.array_distinct(F.concat(
        C.not_null_labels(tier_columns=[]), C.length_labels(tier_limits={}))))
    c = candidates.withColumn(GAME_ONLY_RULES, game_rules)
    decided = L.decide(c, warehouse.table("games"), skip_stored=False, violations_col=GAME_ONLY_RULES)
    kept = decided.filter(F.col("outcome") == L.LOADED)
    for col, n in schemas.GAME_LENGTH_LIMITS.items():
        kept = kept.withColumn(col, cut_to_limit(F.col(col), n))
    load_id = f"ld-{uuid.uuid4().hex}"
    ts = F.lit(load_ts or dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    staged = warehouse.write(f"_staging/{load_id}/games", kept.select(*schemas.GAME_SCALARS, "fetch_id", "pos"))
    warehouse.append("games", staged.withColumns({"created_at": ts, "updated_at": ts, "load_id": F.lit(load_id)}))
    return staged


def append_prize_tiers(spark: SparkSession, candidates: DataFrame, warehouse: Warehouse,
                       load_ts: dt.datetime | None = None) -> DataFrame:
    """Append candidate tiers under their game's id, refusing any that break a tier rule.

    Refused: null or over-long tier fields, broken count rules, no stored game
    (foreign key), or a (game id, tier number) already committed or appended
    earlier in run order. An appended tier takes its parent game's load id.
    """
    flat = candidates.select("response_id", "order", "run_fetched_at", "fetch_id", "pos", "game_id",
                             F.posexplode("tiers").alias("tier_pos", "t")) \
        .select("response_id", "order", "run_fetched_at", "fetch_id", "pos", "tier_pos", "game_id",
                *[F.col("t")[c].alias(c) for c in schemas.TIER_FIELDS])
    nulls = [F.col(c).isNull() for c in schemas.REQUIRED_TIER_COLUMNS]
    long_ = [F.char_length(F.rtrim(F.col(c))) > n for c, n in schemas.TIER_LENGTH_LIMITS.items()]
    counts = C.count_rule_labels(F.col("total_prizes"), F.col("paid_prizes"), F.col("prizes_remaining"))
    bad = nulls[0]
    for x in nulls[1:] + long_:
        bad = bad | x
    bad = F.coalesce(bad, F.lit(False)) | (F.size(counts) > 0)
    games = warehouse.table("games")
    parents = games.groupBy("game_id").agg(F.min("load_id").alias("parent_load_id"))
    committed = A.visible_prize_tiers(games, warehouse.table("prize_tiers")).select("game_id", "tier_number").distinct()
    ok = flat.filter(~bad).join(parents, "game_id").join(committed, ["game_id", "tier_number"], "left_anti") \
        .withColumn("tier_order", F.struct("order", "tier_pos"))
    first = ok.groupBy("game_id", "tier_number").agg(F.min("tier_order").alias("tier_order"))
    kept = ok.join(first, ["game_id", "tier_number", "tier_order"], "left_semi")
    for col, n in schemas.TIER_LENGTH_LIMITS.items():
        kept = kept.withColumn(col, cut_to_limit(F.col(col), n))
    start = warehouse.table("prize_tiers").agg(F.max("prize_tier_id").alias("m")).first().m or 0
    numbered = L.number_in_order(kept, ["run_fetched_at", "fetch_id", "pos", "tier_pos"], start) \
        .withColumnRenamed("seq", "prize_tier_id")
    ts = F.lit(load_ts or dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    staged = warehouse.write(f"_staging/tiers-{uuid.uuid4().hex}", numbered.select(
        "prize_tier_id", "game_id", *schemas.TIER_FIELDS, "response_id", "tier_pos", "parent_load_id"))
    warehouse.append("prize_tiers", staged.withColumns(
        {"created_at": ts, "updated_at": ts, "load_id": F.col("parent_load_id")}))
    return staged.select("game_id", *schemas.TIER_FIELDS, "response_id", "tier_pos")
