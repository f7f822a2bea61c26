"""Clean the stored tables, so that they meet every declared rule.

Parquet enforces no constraint, so rows that break one stay until somebody looks. This job removes them: a
game goes or stays whole, with its committed tiers, and whatever goes is kept in quarantine with its reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.operators import analytics
from tierwise.operators import constraints as C
from tierwise.plans.warehouse import Warehouse
from tierwise.session import stored

CONSTRAINT = "constraint"
GAME_REMOVED = "game_removed"
FOREIGN_KEY = "foreign_key"
UNCOMMITTED = "uncommitted"


def removed_games(games: DataFrame, tiers: DataFrame) -> DataFrame:
    """``game_id`` and ``reason`` of each game that has to go, one row for each id.

    Games that break a rule themselves, or through a committed tier, go first. Of the others whose
    identifiers are equal, the one created first stays (ties: smallest id), so a faulty game never
    drives out a sound one.
    """
    broken = stored(C.stored_integrity_audit(games, tiers).filter(F.col("rule") != C.UNIQUE_IDENTIFIER)
                    .select("relation", "row_id").distinct(), "broken-rows")
    faulty_tiers = broken.filter("relation = 'prize_tiers'").select(F.col("row_id").alias("prize_tier_id"))
    faulty = broken.filter("relation = 'games'").select(F.col("row_id").alias("game_id")).unionByName(
        analytics.visible_prize_tiers(games, tiers).join(faulty_tiers, "prize_tier_id", "left_semi").select("game_id")) \
        .distinct()
    sound = C.with_identifier_key(games.join(faulty, "game_id", "left_anti")
                                  .select("game_id", "game_identifier", "created_at"))
    age = F.struct(F.col("created_at").isNull(), "created_at", "game_id")
    first = sound.groupBy("ident_key").agg(F.min_by("game_id", age).alias("stays"))
    late = sound.join(first, "ident_key").filter(F.col("game_id") != F.col("stays")).select("game_id").distinct()
    return faulty.withColumn("reason", F.lit(CONSTRAINT)).unionByName(
        late.withColumn("reason", F.lit(C.UNIQUE_IDENTIFIER)))


def with_reasons(games: DataFrame, tiers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All games and tiers with the ``reason`` why a row has to go; null for rows that stay."""
    removed = stored(removed_games(games, tiers), "removed-games")
    # A game without an id can't be matched to its fate; the missing id is a broken rule by itself.
    judged = games.join(removed, "game_id", "left").withColumn(
        "reason", F.when(F.col("game_id").isNull(), F.lit(CONSTRAINT)).otherwise(F.col("reason")))
    loads = games.select("game_id", "load_id", F.lit(True).alias("committed")).distinct()
    known = games.select("game_id", F.lit(True).alias("known")).distinct()
    gone = removed.select("game_id", F.lit(True).alias("gone"))
    marked = tiers.join(known, "game_id", "left").join(loads, ["game_id", "load_id"], "left").join(gone, "game_id", "left")
    reason = (F.when(F.col("known").isNull(), F.lit(FOREIGN_KEY))
              .when(F.col("committed").isNull(), F.lit(UNCOMMITTED))
              .when(F.col("gone"), F.lit(GAME_REMOVED)))
    return judged.select(*games.columns, "reason"), marked.select(*tiers.columns, reason.alias("reason"))


def repair_stored_tables(warehouse: Warehouse) -> DataFrame:
    """Remove every game and tier that breaks a rule; return ``relation``, ``row_id`` and ``reason`` of each.

    Rows that stay keep all their values. Both tables and the quarantine change together or not at all; when
    nothing has to go, nothing is written. A second run removes nothing.
    """
    games, tiers = (stored(df, "judged-rows") for df in with_reasons(
        warehouse.table("games"), warehouse.table("prize_tiers")))
    out = {"games": games.filter("reason is not null"), "prize_tiers": tiers.filter("reason is not null")}
    report = out["games"].select(F.lit("games").alias("relation"), F.col("game_id").alias("row_id"), "reason").unionByName(
        out["prize_tiers"].select(F.lit("prize_tiers").alias("relation"), F.col("prize_tier_id").alias("row_id"), "reason"))
    if not report.isEmpty():
        warehouse.replace(games.filter("reason is null"), tiers.filter("reason is null"), quarantine=out)
    return report
