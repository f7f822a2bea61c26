"""Reports over the fetch history, held against plain Python over the same snapshots."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feed import ABSENT, T0, catalogs, detail, tier
from helpers import rows_of, same_bag
from tierwise import queries as Q
from tierwise import schemas
from tierwise.operators import history as H
from tierwise.plans import maintenance as M


@pytest.fixture(scope="module")
def snaps(spark, sf0001):
    rows = H.snapshots(Q.Tables(spark, sf0001).detail_responses, unique_tiers_only=True, keep=("ticket_cost",)).collect()
    tiers = defaultdict(list)
    for r in rows:
        tiers[r.game_id, r.tier_number].append(r)
    for seen in tiers.values():
        seen.sort(key=lambda r: (r.fetched_at, r.response_id))
    return tiers


def test_previous_rows_across_range_borders(spark):
    # One key holds most rows, and a column that isn't carried keeps Spark from sharing one exchange.
    df = spark.range(300_000, numPartitions=16).select(
        F.when(F.col("id") % 10 < 7, 0).otherwise(F.col("id") % 50).alias("k"), F.xxhash64("id").alias("t"),
        (F.col("id") * 7 % 1000).alias("v"), F.repeat(F.lit("x"), 20).alias("wide"))
    got = H.with_previous(df, ["k"], ["t"], ["v"]).select("k", "t", "prev_v")
    expected = df.select("k", "t", F.lag("v").over(Window.partitionBy("k").orderBy("t")).alias("prev_v"))
    assert got.exceptAll(expected).isEmpty() and got.count() == 300_000


def test_compaction_keeps_every_change(spark, sf0001, snaps):
    expected = []
    for (game, tier), seen in snaps.items():
        last = None
        for r in seen:
            counts = (r.total_prizes, r.paid_prizes, r.prizes_remaining)
            if counts == last:
                expected[-1][4:6] = [r.fetched_at, expected[-1][5] + 1]
            else:
                expected.append([game, tier, r.response_id, r.fetched_at, r.fetched_at, 1, *counts])
            last = counts
    assert same_bag(rows_of(Q.tier_history_compaction(spark, sf0001)), [tuple(r) for r in expected])


def test_claims_per_ticket_price(spark, sf0001, snaps):
    claimed, games = defaultdict(int), defaultdict(set)
    for (game, _), seen in snaps.items():
        for a, b in zip(seen, seen[1:]):
            key = (b.ticket_cost or 0, b.fetched_at.date())
            claimed[key] += b.paid_prizes - a.paid_prizes
            games[key].add(game)
    expected = [(*k, claimed[k], len(games[k])) for k in claimed]
    assert same_bag(rows_of(Q.claims_per_ticket_price(spark, sf0001)), expected)


def test_monthly_history_has_no_gaps(spark, sf0001, snaps):
    last, sums = defaultdict(dict), defaultdict(lambda: [0, 0, 0])
    for (game, _), seen in snaps.items():
        for r in seen:
            month = r.fetched_at.date().replace(day=1)
            last[game][month] = max(last[game].get(month, (r.fetched_at, 0)), (r.fetched_at, r.response_id))
            for k, count in enumerate((r.total_prizes, r.paid_prizes, r.prizes_remaining)):
                sums[r.response_id][k] += count or 0
    expected = []
    for game, ends in last.items():
        month = min(ends)
        while month <= max(ends):
            response = ends.get(month, (None, expected[-1][2] if expected else None))[1]
            total, paid, remaining = sums[response]
            ratio = (Decimal(paid) / total).quantize(Decimal("0.0001"), ROUND_HALF_UP) if total else None
            expected.append((game, month, response, total, paid, remaining, ratio and ratio.normalize()))
            month = (month + dt.timedelta(days=32)).replace(day=1)
    got = rows_of(Q.monthly_prize_history(spark, sf0001))
    assert len(got) == len(expected) and set(got) == set(expected)


def test_stale_games_and_expected_return(spark, sf0001):
    t = Q.Tables(spark, sf0001)
    latest = {r.game_id: r.fetched_at for r in H.latest_detail_per_game(t.detail_responses).collect()}
    limit = max(r.fetched_at for r in t.catalog_fetches.collect()) - dt.timedelta(days=30)
    expected = {r.game_id for r in t.games.collect() if latest.get(r.game_id) is None or latest[r.game_id] < limit}
    assert {r.game_id for r in Q.stale_games(spark, sf0001).collect()} == expected
    for r in Q.expected_return_per_dollar(spark, sf0001).collect():
        if r.expected_return is not None:
            assert abs(float(r.expected_return) - r.remaining_value / (r.remaining_tickets * r.ticket_cost)) < 1e-4


@pytest.mark.parametrize("remaining, rate", [([10, 9, 9, 10], None), ([10, 10, 10], None), ([10, 12, 14], None),
                                             ([10, 8, 6], 2.0)])
def test_forecast_of_flat_rising_and_falling_counts(spark, remaining, rate):
    rows = [(k, k, 0, 7, dt.datetime(2025, 1, 1 + k), dt.datetime(2025, 1, 1 + k), 200,
             '{"massGameID":7,"gameName":"g","gameIdentifier":"g","ticketCost":1,"odds":"3","amountPrinted":100,'
             '"startDate":"2024-01-01","prizeTiers":[{"massGameID":7,"tierNumber":1,"prizeAmount":5,"totalPrizes":20,'
             f'"paidPrizes":{20 - n},"prizesRemaining":{n},"prizeDescription":"d","type":"t"}}]}}')
            for k, n in enumerate(remaining)]
    responses = spark.createDataFrame(rows, "response_id long, fetch_id long, pos int, requested_id long, "
                                            "fetched_at timestamp, landed_at timestamp, status int, body string")
    found = H.forecast_prizes_remaining(responses, spark.createDataFrame([(7,)], "game_id long")).collect()
    assert [r.claims_per_day for r in found] == [rate]


def test_orphan_tiers_follow_the_id_they_have(spark):
    at = dt.datetime(2025, 1, 1)
    requests = [(1, at, "rekey", 1, 7), (2, at, "rekey", 7, 8)]
    # A chain of 200 further changes on other ids.
    requests += [(10 + k, at + dt.timedelta(minutes=k), "rekey", 100 + k, 101 + k) for k in range(200)]
    games = spark.createDataFrame([(1,), (100,)], "game_id long")
    tiers = spark.createDataFrame([(1, 1), (2, 7), (3, 100)], "prize_tier_id long, game_id long")
    applied = M.apply_requests(games, tiers, spark.createDataFrame(
        requests, "request_id long, requested_at timestamp, action string, game_id long, new_game_id long"))
    assert sorted(map(tuple, applied.tiers.collect())) == [(1, 8), (2, 8), (3, 300)]
    assert sorted(map(tuple, M.moved_games(applied, tiers).collect())) == [(1, 8, 2), (100, 300, 1)]


def test_nearest_values_across_range_borders(spark):
    df = spark.range(200_000, numPartitions=16).select(
        F.when(F.col("id") % 10 < 7, 0).otherwise(F.col("id") % 50).alias("k"), F.xxhash64("id").alias("t"),
        F.when(F.col("id") % 40_000 == 3, F.col("id")).alias("v"))
    got = H.nearest_values(df, ["k"], ["t"], "v", "before", "after").orderBy("k", "t").toPandas()
    for _, rows in got.groupby("k"):
        assert rows.before.equals(rows.v.ffill().shift()) and rows.after.equals(rows.v.bfill().shift(-1))
    assert len(got) == 200_000


def test_reported_counts_against_neighbouring_fetches(spark, sf0001, snaps):
    # Some reports are moved or given other counts, so that every verdict occurs.
    n = F.col("update_id") % 5
    reports = Q.Tables(spark, sf0001).tier_updates.withColumns({
        "total_prizes": F.when(n == 0, F.col("total_prizes") + 1).otherwise(F.col("total_prizes")),
        "paid_prizes": F.when(n == 1, -1).when(n == 2, F.col("paid_prizes") + 10**6).otherwise(F.col("paid_prizes")),
        "updated_at": F.when(n == 3, F.timestamp_seconds(F.lit(0))).otherwise(F.col("updated_at"))})
    expected = set()
    for u in reports.collect():
        seen = snaps.get((u.game_id, u.tier_number), [])
        earlier, later = [s for s in seen if s.fetched_at <= u.updated_at], [s for s in seen if s.fetched_at > u.updated_at]
        near = [earlier[-1] if earlier else None, later[0] if later else None]
        if not seen:
            verdict = "no_snapshot"
        elif u.total_prizes not in [s.total_prizes for s in near if s]:
            verdict = "total_differs"
        elif near[0] and u.paid_prizes < near[0].paid_prizes:
            verdict = "paid_too_low"
        elif near[1] and u.paid_prizes > near[1].paid_prizes:
            verdict = "paid_too_high"
        else:
            verdict = "agrees"
        expected.add((u.update_id, u.game_id, u.tier_number, *[s and s.response_id for s in near], verdict))
    got = rows_of(H.reconcile_tier_counts(Q.Tables(spark, sf0001).detail_responses, reports))
    assert same_bag(got, list(expected))
    assert {r[-1] for r in expected} >= {"no_snapshot", "total_differs", "paid_too_low", "agrees"}


def test_daily_odds_ranking(spark):
    def body(game, printed, paid, **changes):
        return detail(massGameID=game, prizeTierInfo=ABSENT, amountPrinted=printed, prizeTiers=[
            tier(totalPrizes=100, paidPrizes=paid, prizesRemaining=100 - paid)], **changes)

    landed = [(1, 0, body(1, 1000, 0, gameName="First")), (2, 1, body(1, None, 50, gameName="Second")),
              (3, 1, body(2, 500, 0)), (4, 0, body(3, None, 0)), (5, 5, body(1, 9000, 0))]
    details = spark.createDataFrame([(k, 1, k, 0, T0 + dt.timedelta(days=d), T0, 200, b) for k, d, b in landed],
                                    schemas.DETAIL_RESPONSES)
    listed = '[{"massGameID": 1}, {"massGameID": 2}, {"massGameID": 3}, {"massGameID": 4}, {"massGameID": 1}]'
    got = H.daily_odds_ranking(catalogs(spark, listed, listed, '[{"massGameID": 2}]'), details.unionAll(details))
    day = [T0.date() + dt.timedelta(days=k) for k in range(3)]
    assert [tuple(r) for r in got.orderBy("day", "odds_rank").collect()] == [
        (day[0], 1, 1, "First", 1000, Decimal("0.1000"), 1), (day[0], 3, 4, "Lucky Seven", None, None, 2),
        (day[1], 2, 3, "Lucky Seven", 500, Decimal("0.2000"), 1), (day[1], 1, 2, "Second", 1000, Decimal("0.0526"), 2),
        (day[1], 3, 4, "Lucky Seven", None, None, 3), (day[2], 2, 3, "Lucky Seven", 500, Decimal("0.2000"), 1)]
