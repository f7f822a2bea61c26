"""Fetch history: snapshots, claims between fetches and their per-game reports.

Detail bodies here are made up for the tests. Expected rows come from a
brute-force Python computation over the same hand-built responses.
"""

import datetime as dt
import json
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import rows_of, same_bag
from tierwise import schemas
from tierwise.operators import history as H

T0 = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def _body(game_id, tiers):
    return json.dumps({
        "massGameID": game_id, "gameName": f"Game {game_id}", "gameIdentifier": f"g{game_id}",
        "startDate": "2024-01-01T00:00:00Z", "ticketCost": 5, "odds": "1 in 4.00",
        "amountPrinted": 100000,
        "prizeTiers": [{"tierNumber": n, "prizeAmount": 10 * n, "totalPrizes": tot,
                        "paidPrizes": paid, "prizesRemaining": tot - paid,
                        "prizeDescription": "cash", "type": "instant"} for n, tot, paid in tiers],
    })


# (response_id, game_id, minutes after T0, tiers as (tier_number, total, paid))
FETCHES = [
    (1, 7, 0, [(1, 10, 2), (2, 100, 10)]),
    (2, 7, 60, [(1, 10, 3), (2, 100, 25)]),
    (3, 7, 60, [(1, 10, 3), (2, 100, 24)]),          # same instant as response 2
    (4, 7, 1500, [(1, 10, 10), (2, 120, 30)]),       # next day; tier-2 total changed
    (5, 8, 0, [(1, 5, 1)]),
    (6, 8, 30, [(1, 5, 0)]),                         # paid count went down
    (7, 8, 45, [(1, 5, 2), (1, 5, 2)]),              # lists tier 1 twice
    (8, 9, 10, [(2, 50, 5)]),                        # no top tier
]


def _responses(spark):
    rows = []
    for rid, gid, minutes, tiers in FETCHES:
        at = T0 + dt.timedelta(minutes=minutes)
        rows.append((rid, 100 + rid, 0, gid, at, at, 200, _body(gid, tiers)))
    rows.append(rows[0])                             # an exact repeated row
    rows.append((99, 300, 0, 7, T0, T0, 500, "oops"))
    return spark.createDataFrame(rows, schemas.DETAIL_RESPONSES)


def _expected_claims():
    snaps = {}
    for rid, gid, minutes, tiers in FETCHES:
        nums = [t[0] for t in tiers]
        if len(nums) != len(set(nums)):
            continue
        for n, tot, paid in tiers:
            snaps.setdefault((gid, n), []).append((minutes, rid, paid, tot))
    out = []
    for (gid, n), seq in snaps.items():
        seq.sort()
        for prev, cur in zip(seq, seq[1:]):
            out.append((gid, n, cur[1], T0 + dt.timedelta(minutes=cur[0]), prev[1], cur[2] - prev[2]))
    return out


def test_snapshots_keep_every_tier_of_accepted_details(spark):
    snaps = H.snapshots(_responses(spark))
    assert snaps.columns == H.SNAPSHOT_COLUMNS
    assert snaps.count() == sum(len(t) for _, _, _, t in FETCHES)


def test_claims_between_snapshots(spark):
    got = H.prizes_claimed_between_snapshots(_responses(spark))
    expected = [(g, n, r, at.replace(tzinfo=None), p, c) for g, n, r, at, p, c in _expected_claims()]
    assert same_bag(rows_of(got), expected)


def test_daily_claims_and_regressions(spark):
    daily = {(r[0], r[1]): r[2] for r in H.daily_claims_per_game(_responses(spark)).collect()}
    exp = {}
    for g, _, _, at, _, c in _expected_claims():
        exp[(g, at.date())] = exp.get((g, at.date()), 0) + c
    assert daily == exp
    regs = set(map(tuple, H.snapshot_count_regressions(_responses(spark)).collect()))
    assert (8, 1, 6, "paid_decreased") in regs
    assert (7, 2, 4, "total_changed") in regs
    assert (7, 2, 3, "paid_decreased") in regs
    assert len(regs) == 3


def test_top_prize_and_latest_detail(spark):
    top = {r[0]: (r[1], r[2]) for r in H.top_prize_claimed_out(_responses(spark)).collect()}
    assert set(top) == {7, 8}
    assert top[7] == (dt.datetime(2024, 3, 2, 13, 0), 0)
    assert top[8] == (None, 3)
    latest = {r[0]: r[1] for r in H.latest_detail_per_game(_responses(spark)).collect()}
    assert latest == {7: 4, 8: 7, 9: 8}


def test_with_previous_matches_a_plain_window_on_a_hot_key(spark):
    rnd = random.Random(7)
    # One key holds most rows, so range partitioning cuts it over many partitions.
    rows = [(0 if rnd.random() < 0.7 else rnd.randrange(1, 20), i, rnd.randrange(1000))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, t int, v int").repartition(16)
    got = H.with_previous(df, ["k"], ["t"], ["v"]).select("k", "t", "v", "prev_v")
    w = Window.partitionBy("k").orderBy("t")
    exp = df.withColumn("prev_v", F.lag("v").over(w))
    assert same_bag(rows_of(got), rows_of(exp))


def test_append_snapshots_is_idempotent(spark, tmp_path):
    snaps = H.snapshots(_responses(spark))
    path = str(tmp_path / "history")
    first = H.append_snapshots(snaps, path).count()
    again = H.append_snapshots(snaps, path).count()
    assert first == again == snaps.count()
