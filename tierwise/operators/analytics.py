"""Prize and odds analytics over the stored games and prize_tiers tables.

Every report reads tiers through :func:`visible_prize_tiers`, which hides the
rows of load attempts whose game row was never written. Aggregations run
before joins (one row per game on each side), and every sort ends on the
table keys so results are repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwise.functions import numbers
from tierwise.functions.text import fold_key

SUMMARY_VIEW = "game_prize_summary"


def visible_prize_tiers(games: DataFrame, tiers: DataFrame) -> DataFrame:
    """Committed tiers only: those whose game row carries the same load id."""
    return tiers.join(games.select("game_id", "load_id"), ["game_id", "load_id"], "left_semi") \
        .select(tiers.columns)


def join_games_tiers(games: DataFrame, tiers: DataFrame) -> DataFrame:
    """Every committed tier paired with its game; games without tiers vanish."""
    vis = visible_prize_tiers(games, tiers)
    return vis.join(games.select("game_id", "game_name", "ticket_cost"), "game_id", "inner") \
        .select("prize_tier_id", "game_id", "tier_number", "game_name", "ticket_cost")


def prize_totals(games: DataFrame, tiers: DataFrame) -> DataFrame:
    """Exact 64-bit sums of paid, total and remaining prizes per game."""
    vis = visible_prize_tiers(games, tiers)
    return vis.groupBy("game_id").agg(
        F.sum(F.col("paid_prizes").cast("long")).alias("total_paid"),
        F.sum(F.col("total_prizes").cast("long")).alias("total_prizes"),
        F.sum(F.col("prizes_remaining").cast("long")).alias("total_remaining"),
    )


def _odds_columns(totals: DataFrame) -> DataFrame:
    p, t, r = F.col("total_paid"), F.col("total_prizes"), F.col("total_remaining")
    sold = F.when(t != 0, p)
    return totals.select(
        "game_id",
        p.alias("total_paid_tickets"),
        t.alias("actual_total_prizes"),
        r.alias("remaining_prizes"),
        numbers.ratio(p, t, 4).alias("percent_tickets_sold"),
        sold.alias("estimated_tickets_sold"),
    )


def estimated_odds(games: DataFrame, tiers: DataFrame) -> DataFrame:
    """Each game's current chance of a winning ticket, best estimate first.

    Tickets sold are estimated as prizes paid, remaining tickets as print run
    minus that, and the estimate is remaining prizes over remaining tickets.
    """
    base = _odds_columns(prize_totals(games, tiers))
    joined = base.join(games.select("game_id", "game_name", "odds", "amount_printed"), "game_id")
    remaining = (F.col("amount_printed").cast("long") - F.col("estimated_tickets_sold"))
    out = joined.withColumn("remaining_tickets", remaining).withColumn(
        "estimated_new_odds",
        numbers.ratio(F.col("remaining_prizes"), F.col("remaining_tickets"), 4))
    return out.select(
        "game_id", "game_name", "odds", "total_paid_tickets", "actual_total_prizes",
        "remaining_prizes", "percent_tickets_sold", "estimated_tickets_sold",
        "amount_printed", "remaining_tickets", "estimated_new_odds",
    ).orderBy(F.col("estimated_new_odds").desc_nulls_last(), F.col("game_id"))


def best_odds_game(games: DataFrame, tiers: DataFrame) -> DataFrame:
    """The game with the best estimated odds: the first row of :func:`estimated_odds`."""
    return estimated_odds(games, tiers).limit(1).select("game_name", "estimated_new_odds")


def percent_tickets_sold(games: DataFrame, tiers: DataFrame) -> DataFrame:
    """Fraction of a game's prizes already paid, to four places."""
    return _odds_columns(prize_totals(games, tiers)).select("game_id", "percent_tickets_sold")


def estimated_tickets_sold(games: DataFrame, tiers: DataFrame) -> DataFrame:
    """Tickets sold estimated as prizes paid; null when the game has no prizes."""
    return _odds_columns(prize_totals(games, tiers)).select("game_id", "estimated_tickets_sold")


def remaining_tickets(games: DataFrame, tiers: DataFrame) -> DataFrame:
    """Print run minus estimated tickets sold."""
    return estimated_odds(games, tiers).select("game_id", "remaining_tickets")


def estimated_new_odds(games: DataFrame, tiers: DataFrame) -> DataFrame:
    """Remaining prizes over remaining tickets, to four places."""
    return estimated_odds(games, tiers).select("game_id", "estimated_new_odds")


def percent_remaining(games: DataFrame, tiers: DataFrame) -> DataFrame:
    """Percentage of each committed tier's prizes still unclaimed."""
    vis = visible_prize_tiers(games, tiers)
    return vis.select("prize_tier_id",
                      numbers.percent_remaining(F.col("prizes_remaining"), F.col("total_prizes"))
                      .alias("percent_remaining"))


SUMMARY_COLUMNS = [
    "game_id", "game_name", "game_identifier", "ticket_cost", "odds", "start_date",
    "tier_number", "prize_amount", "total_prizes", "paid_prizes", "prizes_remaining",
    "prize_description", "type_of_win", "percent_remaining",
]


def _summary_rows(games: DataFrame, tiers: DataFrame) -> DataFrame:
    vis = visible_prize_tiers(games, tiers)
    g = games.select("game_id", "game_name", "game_identifier", "ticket_cost", "odds",
                     "start_date", fold_key(F.col("game_name")).alias("_name_key"))
    joined = g.join(vis.drop("created_at", "updated_at", "load_id", "prize_tier_id"), "game_id")
    return joined.withColumn(
        "percent_remaining",
        numbers.percent_remaining(F.col("prizes_remaining"), F.col("total_prizes")))


def _summary_order():
    return [F.col("ticket_cost"), F.col("_name_key"), F.col("game_id"), F.col("tier_number")]


def game_prize_summary(games: DataFrame, tiers: DataFrame, register_view: bool = True) -> DataFrame:
    """Each game joined with its committed tiers and their percentage remaining.

    Ordered by ticket cost, then name ignoring case, accents and trailing
    spaces, then game id and tier number. Also registered as the temporary
    view ``game_prize_summary`` for SQL users.
    """
    out = _summary_rows(games, tiers).orderBy(*_summary_order()).select(SUMMARY_COLUMNS)
    if register_view:
        out.createOrReplaceTempView(SUMMARY_VIEW)
    return out


def summary_preview(games: DataFrame, tiers: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the prize summary in its own order (a top-k, no global sort)."""
    return _summary_rows(games, tiers).orderBy(*_summary_order()).limit(n).select(SUMMARY_COLUMNS)


def mostly_unclaimed_tiers(games: DataFrame, tiers: DataFrame, threshold: float = 50.0) -> DataFrame:
    """Tiers whose rounded percentage remaining is above ``threshold``, richest prize first."""
    rows = _summary_rows(games, tiers)
    return rows.filter(F.col("percent_remaining") > F.lit(threshold)).orderBy(
        F.col("prize_amount").desc(), F.col("percent_remaining").desc(),
        F.col("game_id"), F.col("tier_number")).select(SUMMARY_COLUMNS)


def top_prizes_remaining(games: DataFrame, tiers: DataFrame) -> DataFrame:
    """Top-prize tiers that still have prizes left, largest prize first."""
    rows = _summary_rows(games, tiers)
    return rows.filter((F.col("tier_number") == 1) & (F.col("prizes_remaining") > 0)).orderBy(
        F.col("prize_amount").desc(), F.col("game_id")).select(
        "game_name", "prize_amount", "prizes_remaining", "total_prizes", "percent_remaining")


GAME_COLUMNS = ["game_id", "game_name", "game_identifier", "start_date", "ticket_cost", "odds",
                "amount_printed", "created_at", "updated_at"]


def most_printed_game(games: DataFrame) -> DataFrame:
    """The game with the largest print run; unknown print runs rank last."""
    return games.orderBy(F.col("amount_printed").desc_nulls_last(), F.col("game_id")) \
        .limit(1).select(GAME_COLUMNS)


def games_by_cost(games: DataFrame) -> DataFrame:
    """All games, dearest ticket first."""
    return games.orderBy(F.col("ticket_cost").desc(), F.col("game_id")) \
        .select("game_name", "ticket_cost", "odds", "start_date")


def odds_values(games: DataFrame) -> DataFrame:
    """Each game's odds text read as a number (see :func:`numbers.odds_as_decimal`)."""
    return games.select("game_id", numbers.odds_as_decimal(F.col("odds")).alias("odds_value"))


def ticket_cost_stats(games: DataFrame) -> DataFrame:
    """Game count and mean numeric odds per ticket price, cheapest first.

    Null odds are counted but not averaged; empty odds text counts as 0.00.
    """
    return games.groupBy("ticket_cost").agg(
        F.count(F.lit(1)).alias("game_count"),
        F.avg(numbers.odds_as_decimal(F.col("odds"))).cast(T.DecimalType(14, 6)).alias("avg_odds"),
    ).orderBy("ticket_cost")


def remaining_prize_value(games: DataFrame, tiers: DataFrame) -> DataFrame:
    """Dollar value of unclaimed prizes per game, and the count left in its top tier."""
    vis = visible_prize_tiers(games, tiers)
    return vis.groupBy("game_id").agg(
        F.sum(F.col("prize_amount").cast("long") * F.col("prizes_remaining").cast("long"))
        .alias("remaining_value"),
        F.max(F.when(F.col("tier_number") == 1, F.col("prizes_remaining"))).alias("top_prizes_remaining"),
    )


def expected_return_per_dollar(games: DataFrame, tiers: DataFrame) -> DataFrame:
    """Prize money that a dollar spent on a game's unsold tickets is expected to return, best first."""
    value = remaining_prize_value(games, tiers).select("game_id", "remaining_value")
    left = remaining_tickets(games, tiers)
    spent = F.col("remaining_tickets") * F.col("ticket_cost").cast("long")
    known = (F.col("remaining_tickets") > 0) & (F.col("ticket_cost") > 0)
    return games.select("game_id", "game_name", "ticket_cost").join(value, "game_id").join(left, "game_id") \
        .select("game_id", "game_name", "ticket_cost", "remaining_value", "remaining_tickets",
                numbers.ratio(F.col("remaining_value"), F.when(known, spent), 4).alias("expected_return")) \
        .orderBy(F.desc_nulls_last("expected_return"), "game_id")


def approx_odds_quantiles(games: DataFrame, tiers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the estimated odds per ticket price.

    ``percentile_approx`` keeps a bounded sketch per group, so a ticket price
    holding most games never gathers its values in one task; the rank error is
    at most ``n / accuracy``.
    """
    est = estimated_odds(games, tiers).filter(F.col("estimated_new_odds").isNotNull()) \
        .select("game_id", "estimated_new_odds")
    joined = est.join(games.select("game_id", "ticket_cost"), "game_id")
    q = F.percentile_approx("estimated_new_odds", [0.5, 0.9], accuracy)
    return joined.groupBy("ticket_cost").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")) \
        .select("ticket_cost", "n",
                F.col("_q")[0].cast(T.DecimalType(24, 4)).alias("p50"),
                F.col("_q")[1].cast(T.DecimalType(24, 4)).alias("p90"))


def games_without_tiers(games: DataFrame, tiers: DataFrame) -> DataFrame:
    """Stored games with no committed tier; they vanish from every joined report."""
    vis = visible_prize_tiers(games, tiers)
    return games.join(vis.select("game_id"), "game_id", "left_anti").select("game_id", "game_name")


# ---------------------------------------------------------------------------
# Reference SQL for DuckDB over views named after the tables. Ratios use the
# integer recipe sign * ((2|a|10^k + |b|) // 2|b|), so they are exact there too.

def _sql_ratio(a: str, b: str, k: int) -> str:
    scale = 10 ** k
    unit = "0." + "0" * (k - 1) + "1"
    return (f"CAST(CAST(CASE WHEN ({b}) = 0 OR ({a}) IS NULL OR ({b}) IS NULL THEN NULL ELSE "
            f"sign({a}) * sign({b}) * ((2 * abs(CAST({a} AS HUGEINT)) * {scale} + abs({b})) "
            f"// (2 * abs(CAST({b} AS HUGEINT)))) END AS DECIMAL(24,0)) * {unit} AS DECIMAL(24,{k}))")


VISIBLE_TIERS_SQL = """
SELECT t.* FROM prize_tiers t
WHERE EXISTS (SELECT 1 FROM games g WHERE g.game_id = t.game_id AND g.load_id = t.load_id)
"""

PRIZE_TOTALS_SQL = f"""
WITH vt AS ({VISIBLE_TIERS_SQL})
SELECT game_id, CAST(sum(paid_prizes) AS BIGINT) AS total_paid,
       CAST(sum(total_prizes) AS BIGINT) AS total_prizes,
       CAST(sum(prizes_remaining) AS BIGINT) AS total_remaining
FROM vt GROUP BY game_id
"""

ESTIMATED_ODDS_SQL = f"""
WITH t AS ({PRIZE_TOTALS_SQL}),
s AS (
  SELECT g.game_id, g.game_name, g.odds, t.total_paid AS total_paid_tickets,
         t.total_prizes AS actual_total_prizes, t.total_remaining AS remaining_prizes,
         {_sql_ratio('t.total_paid', 't.total_prizes', 4)} AS percent_tickets_sold,
         CASE WHEN t.total_prizes <> 0 THEN t.total_paid END AS estimated_tickets_sold,
         g.amount_printed
  FROM t JOIN games g USING (game_id)),
r AS (SELECT *, CAST(amount_printed AS BIGINT) - estimated_tickets_sold AS remaining_tickets FROM s)
SELECT game_id, game_name, odds, total_paid_tickets, actual_total_prizes, remaining_prizes,
       percent_tickets_sold, estimated_tickets_sold, amount_printed, remaining_tickets,
       {_sql_ratio('remaining_prizes', 'remaining_tickets', 4)} AS estimated_new_odds
FROM r ORDER BY estimated_new_odds DESC NULLS LAST, game_id
"""

BEST_ODDS_GAME_SQL = f"""
SELECT game_name, estimated_new_odds FROM ({ESTIMATED_ODDS_SQL}) e
ORDER BY estimated_new_odds DESC NULLS LAST, game_id LIMIT 1
"""

PERCENT_REMAINING_SQL = f"""
WITH vt AS ({VISIBLE_TIERS_SQL})
SELECT prize_tier_id, {_sql_ratio('CAST(prizes_remaining AS BIGINT) * 100', 'total_prizes', 2)}
       AS percent_remaining
FROM vt
"""

MOST_PRINTED_GAME_SQL = """
SELECT game_id, game_name, game_identifier, start_date, ticket_cost, odds, amount_printed,
       created_at, updated_at
FROM games ORDER BY amount_printed DESC NULLS LAST, game_id LIMIT 1
"""

GAMES_BY_COST_SQL = """
SELECT game_name, ticket_cost, odds, start_date FROM games ORDER BY ticket_cost DESC, game_id
"""

JOIN_GAMES_TIERS_SQL = f"""
WITH vt AS ({VISIBLE_TIERS_SQL})
SELECT vt.prize_tier_id, vt.game_id, vt.tier_number, g.game_name, g.ticket_cost
FROM vt JOIN games g USING (game_id)
"""

GAMES_WITHOUT_TIERS_SQL = f"""
WITH vt AS ({VISIBLE_TIERS_SQL})
SELECT game_id, game_name FROM games g
WHERE NOT EXISTS (SELECT 1 FROM vt WHERE vt.game_id = g.game_id)
"""

REMAINING_PRIZE_VALUE_SQL = f"""
WITH vt AS ({VISIBLE_TIERS_SQL})
SELECT game_id, CAST(sum(CAST(prize_amount AS BIGINT) * prizes_remaining) AS BIGINT) AS remaining_value,
       max(CASE WHEN tier_number = 1 THEN prizes_remaining END) AS top_prizes_remaining
FROM vt GROUP BY game_id
"""
