"""Print runs from free-text prize notes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.functions.extract import printed_tickets, printed_tickets_loose


def extract_printed(notes: DataFrame, loose: bool = False) -> DataFrame:
    """The print run each note states, by the two-pattern (or five-pattern) rule."""
    fn = printed_tickets_loose if loose else printed_tickets
    return notes.select("note_id", fn(F.col("text")).alias("printed"))


def fill_missing_print_runs(games: DataFrame, notes: DataFrame) -> DataFrame:
    """Proposed print runs for stored games without one, from their notes.

    The distinct extracted values per game are counted with a partial
    aggregation (no per-game list is gathered); a game gets a value only when
    its notes agree on exactly one.
    """
    found = notes.filter(F.col("game_id").isNotNull()).select(
        "game_id", printed_tickets(F.col("text")).alias("printed")).filter(F.col("printed").isNotNull()) \
        .distinct()
    per_game = found.groupBy("game_id").agg(F.count(F.lit(1)).alias("candidate_count"),
                                           F.min("printed").alias("_only"))
    missing = games.filter(F.col("amount_printed").isNull()).select("game_id")
    out = missing.join(per_game, "game_id", "left")
    n = F.coalesce(F.col("candidate_count"), F.lit(0)).cast("int")
    return out.select("game_id", n.alias("candidate_count"),
                      F.when(n == 1, F.col("_only")).cast("int").alias("amount_printed"))
