"""Integrity rules of the stored tables, evaluated as data-quality checks.

Parquet enforces neither NOT NULL, CHECK, PRIMARY KEY, UNIQUE nor FOREIGN KEY,
so every rule is an operator that flags rows. Candidate checks work on a
decoded detail with its tiers nested (``tiers: array<struct>``), using
higher-order functions inside the row, so they need no shuffle. Key checks
use per-key aggregates (partially aggregated before the shuffle) and joins
whose build side holds one row per key, so a hot key never gathers in one
task. Only the identifier check lists, for each clash, all ids of its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise import schemas
from tierwise.functions.text import fold_key, stored_length
from tierwise.session import ensure_checkpoint_dir

PAID_NOT_ABOVE_TOTAL = "paid_not_above_total"
REMAINING_NOT_NEGATIVE = "remaining_not_negative"
BALANCE = "balance"
UNIQUE_TIER = "unique_tier"
UNIQUE_IDENTIFIER = "unique_identifier"


def _labels(*parts: Column) -> Column:
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*parts))))


def _is_null(field: str):
    return lambda t: t[field].isNull()


def _too_long(field: str, limit: int):
    return lambda t: stored_length(t[field]) > limit


def not_null_labels(game_columns=schemas.REQUIRED_GAME_COLUMNS,
                    tier_columns=schemas.REQUIRED_TIER_COLUMNS) -> Column:
    """Sorted ``not_null:COLUMN`` / ``not_null:tiers.COLUMN`` labels of a candidate row."""
    parts = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in game_columns]
    parts += [F.when(F.exists("tiers", _is_null(c)), F.lit(f"not_null:tiers.{c}"))
              for c in tier_columns]
    return _labels(*parts)


def length_labels(game_limits=schemas.GAME_LENGTH_LIMITS,
                  tier_limits=schemas.TIER_LENGTH_LIMITS) -> Column:
    """Sorted ``length:COLUMN`` labels; trailing spaces beyond a limit do not count."""
    parts = [F.when(stored_length(F.col(c)) > n, F.lit(f"length:{c}")) for c, n in game_limits.items()]
    parts += [F.when(F.exists("tiers", _too_long(c, n)), F.lit(f"length:tiers.{c}"))
              for c, n in tier_limits.items()]
    return _labels(*parts)


# Each count rule and when a tier's total, paid and remaining counts break it.
COUNT_RULES = {
    PAID_NOT_ABOVE_TOTAL: lambda total, paid, remaining: paid > total,
    REMAINING_NOT_NEGATIVE: lambda total, paid, remaining: remaining < 0,
    BALANCE: lambda total, paid, remaining: remaining.cast("long") != total.cast("long") - paid.cast("long"),
}


def count_rule_labels(total: Column, paid: Column, remaining: Column) -> Column:
    """Broken count rules of one tier; a rule with a null operand is not broken."""
    return _labels(*[F.when(broken(total, paid, remaining), F.lit(rule)) for rule, broken in COUNT_RULES.items()])


def tier_count_labels() -> Column:
    """Count rules broken by any tier of a candidate row."""
    def by_any(broken) -> Column:
        return F.exists("tiers", lambda t: broken(t["total_prizes"], t["paid_prizes"], t["prizes_remaining"]))

    labels = _labels(*[F.when(by_any(broken), F.lit(rule)) for rule, broken in COUNT_RULES.items()])
    return F.when(F.col("tiers").isNotNull(), labels)


def repeated_tier_numbers() -> Column:
    """Tier numbers listed more than once in a candidate's tiers, ascending."""
    # Sorted once, in a list of one, so that equal numbers are neighbours however many tiers there are.
    ordered = F.array(F.sort_array(F.array_compact(F.col("tiers")["tier_number"])))
    again = F.transform(ordered, lambda numbers: F.filter(numbers, lambda n, i: n == F.get(numbers, i - 1)))
    return F.array_distinct(F.get(again, 0))


def local_violations(candidates: DataFrame) -> DataFrame:
    """Add ``local_violations``: every rule a candidate breaks on its own."""
    labels = F.array_sort(F.array_distinct(F.concat(
        not_null_labels(), length_labels(), tier_count_labels(),
        F.when(F.size(repeated_tier_numbers()) > 0, F.array(F.lit(UNIQUE_TIER)))
         .otherwise(F.array().cast("array<string>")))))
    return candidates.withColumn("local_violations", labels)


def check_not_null(candidates: DataFrame) -> DataFrame:
    out = candidates.select("response_id", not_null_labels().alias("violations"))
    return out.filter(F.size("violations") > 0)


def check_lengths(candidates: DataFrame) -> DataFrame:
    out = candidates.select("response_id", length_labels().alias("violations"))
    return out.filter(F.size("violations") > 0)


def check_prize_counts(tier_rows: DataFrame) -> DataFrame:
    """One row per flattened tier breaking a count rule."""
    out = tier_rows.select("response_id", "tier_pos", "game_id", "tier_number", count_rule_labels(
        F.col("total_prizes"), F.col("paid_prizes"), F.col("prizes_remaining")).alias("violations"))
    return out.filter(F.size("violations") > 0)


def check_unique_tier(candidates: DataFrame) -> DataFrame:
    out = candidates.select("response_id", "game_id", repeated_tier_numbers().alias("repeated"))
    return out.filter(F.size("repeated") > 0)


def check_primary_keys(candidates: DataFrame, games: DataFrame) -> DataFrame:
    """Candidates whose id is stored or repeats an earlier candidate's (by ``order``)."""
    first = candidates.groupBy("game_id").agg(F.min("order").alias("_first"))
    stored = games.select("game_id").distinct().withColumn("in_stored", F.lit(True))
    out = candidates.join(first, "game_id").join(stored, "game_id", "left").select(
        "response_id", "game_id",
        F.coalesce(F.col("in_stored"), F.lit(False)).alias("in_stored"),
        (F.col("order") > F.col("_first")).alias("earlier_in_batch"))
    return out.filter(F.col("in_stored") | F.col("earlier_in_batch"))


def check_foreign_key(games: DataFrame, tiers: DataFrame) -> DataFrame:
    """Stored tiers whose game id matches no stored game (any load id)."""
    return tiers.join(games.select("game_id"), "game_id", "left_anti") \
        .select("prize_tier_id", "game_id", "tier_number")


def with_identifier_key(df: DataFrame, column: str = "game_identifier") -> DataFrame:
    return df.withColumn("ident_key", fold_key(F.col(column)))


def check_unique_identifier(candidates: DataFrame, games: DataFrame) -> DataFrame:
    """Candidates whose identifier equals a stored or earlier candidate's, under another id.

    Whether a candidate clashes is decided from per-key aggregates: the two
    smallest first appearances by distinct game id. Only the flagged
    candidates are then joined with the ids of their key to list them.
    """
    # The candidates are read by three branches below; checkpoint them once.
    ensure_checkpoint_dir(candidates.sparkSession)
    # Only a null identifier has a null key; a filter on the key would compute the keys twice.
    c = with_identifier_key(candidates.select("response_id", "game_id", "game_identifier", "order")
                            .filter(F.col("game_identifier").isNotNull())).checkpoint()
    firsts = c.groupBy("ident_key", "game_id").agg(F.min("order").alias("first"))
    ranked = firsts.groupBy("ident_key").agg(
        F.min(F.struct("first", "game_id")).alias("m1"))
    second = firsts.join(ranked, "ident_key").filter(F.col("game_id") != F.col("m1.game_id")) \
        .groupBy("ident_key").agg(F.min("first").alias("m2"))
    stored = with_identifier_key(games.select("game_id", "game_identifier")) \
        .filter(F.col("ident_key").isNotNull()).select("ident_key", F.col("game_id").alias("sid"))
    stored_keys = stored.groupBy("ident_key").agg(
        F.min("sid").alias("s_min"), F.max("sid").alias("s_max"))
    flagged = c.join(ranked, "ident_key", "left").join(second, "ident_key", "left") \
        .join(stored_keys, "ident_key", "left")
    earlier = F.when(F.col("game_id") != F.col("m1.game_id"), F.col("m1.first") < F.col("order")) \
        .otherwise(F.coalesce(F.col("m2") < F.col("order"), F.lit(False)))
    stored_clash = F.col("s_min").isNotNull() & (
        (F.col("s_min") != F.col("game_id")) | (F.col("s_max") != F.col("game_id")))
    flagged = flagged.filter(earlier | stored_clash).select(
        "response_id", "game_id", "game_identifier", "ident_key", "order")
    from_batch = flagged.join(firsts.withColumnRenamed("game_id", "other"), "ident_key") \
        .filter((F.col("other") != F.col("game_id")) & (F.col("first") < F.col("order"))) \
        .select("response_id", "other")
    from_stored = flagged.join(stored, "ident_key").filter(F.col("sid") != F.col("game_id")) \
        .select("response_id", F.col("sid").alias("other"))
    ids = from_batch.unionByName(from_stored).groupBy("response_id") \
        .agg(F.array_sort(F.collect_set("other")).alias("clash_ids"))
    return flagged.join(ids, "response_id").select("response_id", "game_id", "game_identifier", "clash_ids")


def stored_integrity_audit(games: DataFrame, tiers: DataFrame) -> DataFrame:
    """One row per stored row and declared rule it breaks.

    Games: not_null, length and unique_identifier (both rows of a clash).
    Tiers: not_null, length, the three count rules, foreign_key (no game),
    uncommitted (a game exists, but none with the tier's load id) and
    duplicate_tier (another committed row has the same game and tier number).
    """
    g_rules = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in schemas.REQUIRED_GAME_COLUMNS]
    g_rules += [F.when(stored_length(F.col(c)) > n, F.lit(f"length:{c}"))
                for c, n in schemas.GAME_LENGTH_LIMITS.items()]
    keyed = with_identifier_key(games.select("game_id", "game_identifier"))
    clashing = keyed.filter(F.col("ident_key").isNotNull()).groupBy("ident_key") \
        .agg(F.countDistinct("game_id").alias("_ids")).filter(F.col("_ids") > 1)
    clash_rows = keyed.join(clashing, "ident_key", "left_semi").select("game_id") \
        .withColumn("_clash", F.lit(True)).distinct()
    g = games.join(clash_rows, "game_id", "left").select(
        F.lit("games").alias("relation"), F.col("game_id").alias("row_id"),
        F.explode(F.array_compact(F.array(*g_rules, F.when(F.col("_clash"), F.lit(UNIQUE_IDENTIFIER)))))
        .alias("rule"))

    t_rules = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}"))
               for c in ["game_id"] + schemas.REQUIRED_TIER_COLUMNS]
    t_rules += [F.when(stored_length(F.col(c)) > n, F.lit(f"length:{c}"))
                for c, n in schemas.TIER_LENGTH_LIMITS.items()]
    ids = games.select("game_id").distinct().withColumn("_has_game", F.lit(True))
    commits = games.select("game_id", "load_id").distinct().withColumn("_committed", F.lit(True))
    t = tiers.join(ids, "game_id", "left").join(commits, ["game_id", "load_id"], "left")
    committed = F.coalesce(F.col("_committed"), F.lit(False))
    dup_keys = t.filter(committed).groupBy("game_id", "tier_number").agg(F.count(F.lit(1)).alias("_n")) \
        .filter(F.col("_n") > 1).select("game_id", "tier_number", F.lit(True).alias("_dup"))
    t = t.join(dup_keys, ["game_id", "tier_number"], "left")
    t_rules += [
        F.when(F.col("_has_game").isNull(), F.lit("foreign_key")),
        F.when(F.col("_has_game") & ~committed, F.lit("uncommitted")),
        F.when(committed & F.coalesce(F.col("_dup"), F.lit(False)), F.lit("duplicate_tier")),
    ]
    counts = count_rule_labels(F.col("total_prizes"), F.col("paid_prizes"), F.col("prizes_remaining"))
    tr = t.select(F.lit("prize_tiers").alias("relation"), F.col("prize_tier_id").alias("row_id"),
                  F.explode(F.concat(F.array_compact(F.array(*t_rules)), counts)).alias("rule"))
    return g.unionByName(tr)
