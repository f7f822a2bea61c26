"""Analytics over the stored tables: hand-built golden rows and DuckDB reference SQL."""

import datetime as dt
from decimal import Decimal

import pytest

from helpers import duck, duck_rows, rows_of, same_bag
from tierwise import queries, schemas
from tierwise.operators import analytics as A

LOAD = "ld-test"
TS = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _games(spark):
    rows = [
        (1, "Gold Rush", "gold-rush", dt.datetime(2024, 1, 2), 5, "1 in 4.00", 10000),
        (2, "blue moon", "blue-moon", dt.datetime(2024, 2, 6), 5, "3.50", 20000),
        (3, "Café Cash", "cafe-cash", dt.datetime(2024, 3, 5), 10, None, None),
        (4, "Dry Well", "dry-well", dt.datetime(2024, 4, 2), 10, "", 5000),
        (5, "End Run", "end-run", dt.datetime(2024, 5, 7), 20, "2.75", 1000),
        (6, "Fresh Start", "fresh-start", dt.datetime(2024, 6, 4), 20, "1 in 3.10", 30000),
    ]
    return spark.createDataFrame([r + (TS, TS, LOAD) for r in rows], schemas.GAMES)


def _tiers(spark, extra=()):
    rows = [
        (1, 1, 1000, 160, 137, 23), (1, 2, 5, 2340, 863, 1477), (2, 1, 5000, 4, 4, 0),
        (2, 2, 10, 5996, 2998, 2998), (3, 1, 20000, 3, 1, 2), (4, 1, 100, 0, 0, 0),
        (5, 1, 50, 1000, 1000, 0),
    ] + list(extra)
    out = []
    for i, r in enumerate(rows):
        load = r[6] if len(r) > 6 else LOAD
        out.append((i + 1,) + tuple(r[:6]) + ("prize", "cash", TS, TS, load))
    return spark.createDataFrame(out, schemas.PRIZE_TIERS)


def test_estimated_odds_golden(spark):
    rows = A.estimated_odds(_games(spark), _tiers(spark)).collect()
    assert [r.game_id for r in rows] == [2, 1, 3, 4, 5]
    by_id = {r.game_id: r for r in rows}
    assert by_id[2].percent_tickets_sold == Decimal("0.5003")
    assert by_id[2].remaining_tickets == 16998
    assert by_id[2].estimated_new_odds == Decimal("0.1764")
    assert by_id[1].estimated_new_odds == Decimal("0.1667")
    assert by_id[3].remaining_tickets is None and by_id[3].estimated_tickets_sold == 1
    assert by_id[4].percent_tickets_sold is None and by_id[4].estimated_tickets_sold is None
    assert by_id[5].remaining_tickets == 0 and by_id[5].estimated_new_odds is None


def test_uncommitted_tiers_are_hidden(spark):
    # A tier left by a failed attempt (other load id) and an orphan tier.
    tiers = _tiers(spark, extra=[(1, 3, 1, 10, 0, 10, "ld-failed"), (99, 1, 1, 10, 0, 10, LOAD)])
    totals = {r.game_id: r for r in A.prize_totals(_games(spark), tiers).collect()}
    assert totals[1].total_prizes == 2500
    assert 99 not in totals


def test_percent_remaining_is_decimal_exact(spark):
    rows = {r.prize_tier_id: r.percent_remaining
            for r in A.percent_remaining(_games(spark), _tiers(spark)).collect()}
    assert rows[1] == Decimal("14.38")
    assert rows[2] == Decimal("63.12")
    assert rows[6] is None


def test_summary_orders_names_ignoring_case_and_accents(spark):
    rows = A.game_prize_summary(_games(spark), _tiers(spark)).collect()
    assert [(r.game_id, r.tier_number) for r in rows] == [
        (2, 1), (2, 2), (1, 1), (1, 2), (3, 1), (4, 1), (5, 1)]
    assert spark.table(A.SUMMARY_VIEW).count() == 7
    preview = A.summary_preview(_games(spark), _tiers(spark)).collect()
    assert [(r.game_id, r.tier_number) for r in preview] == [(r.game_id, r.tier_number) for r in rows]


def test_named_report_orders(spark):
    g, t = _games(spark), _tiers(spark)
    assert [r.game_id for r in A.most_printed_game(g).collect()] == [6]
    assert [r.game_name for r in A.best_odds_game(g, t).collect()] == ["blue moon"]
    assert [r.game_name for r in A.games_by_cost(g).collect()] == [
        "End Run", "Fresh Start", "Café Cash", "Dry Well", "Gold Rush", "blue moon"]
    assert [(r.game_id, r.tier_number) for r in A.mostly_unclaimed_tiers(g, t).collect()] == [(3, 1), (1, 2)]
    assert [r.game_name for r in A.top_prizes_remaining(g, t).collect()] == ["Café Cash", "Gold Rush"]
    assert [r.game_id for r in A.games_without_tiers(g, t).collect()] == [6]


def test_ticket_cost_stats_golden(spark):
    rows = [(r.ticket_cost, r.game_count, r.avg_odds) for r in A.ticket_cost_stats(_games(spark)).collect()]
    assert rows == [(5, 2, Decimal("2.250000")), (10, 2, Decimal("0.000000")), (20, 2, Decimal("1.875000"))]


@pytest.mark.parametrize("text,value", [
    ("1 in 4.50", "1.00"), ("3.85", "3.85"), ("1:3.9", "1.00"), ("Overall odds 1 in 3", "0.00"),
    ("", "0.00"), ("  2.345", "2.35"), ("-2.345", "-2.35"), (".5", "0.50"), ("1e3", "1000.00"),
    ("1e12", None), (None, None),
])
def test_odds_as_decimal(spark, text, value):
    df = spark.createDataFrame([(1, text)], "game_id long, odds string")
    got = A.odds_values(df).collect()[0].odds_value
    assert got == (Decimal(value) if value is not None else None)


REFERENCE_SQL = {
    "estimated_odds": A.ESTIMATED_ODDS_SQL,
    "best_odds_game": A.BEST_ODDS_GAME_SQL,
    "prize_totals": A.PRIZE_TOTALS_SQL,
    "percent_remaining": A.PERCENT_REMAINING_SQL,
    "most_printed_game": A.MOST_PRINTED_GAME_SQL,
    "games_by_cost": A.GAMES_BY_COST_SQL,
    "join_games_tiers": A.JOIN_GAMES_TIERS_SQL,
    "games_without_tiers": A.GAMES_WITHOUT_TIERS_SQL,
    "remaining_prize_value": A.REMAINING_PRIZE_VALUE_SQL,
}
ORDERED = {"estimated_odds", "best_odds_game", "most_printed_game", "games_by_cost"}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, sf001, name):
    got = rows_of(getattr(queries, name)(spark, sf001))
    want = duck_rows(duck(sf001), REFERENCE_SQL[name])
    if name in ORDERED:
        assert got == want
    else:
        assert same_bag(got, want)
