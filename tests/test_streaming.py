"""Streaming jobs: files land one by one, late data included, with a restart in between.

Detail bodies and tier reports here are made up for the tests.
"""

import datetime as dt

from feed import land
from helpers import rows_of, same_bag
from test_history import _responses
from tierwise import schemas
from tierwise.operators import history as H
from tierwise.streaming import jobs as S

T0 = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def test_latest_tier_counts_stream_survives_restart_and_late_rows(spark, tmp_path):
    def upd(uid, hours, n, paid):
        return (uid, T0 + dt.timedelta(hours=hours), 1, n, 10, paid, 10 - paid)
    landed = tmp_path / "landed"
    root = str(tmp_path / "out")
    land(spark.createDataFrame([upd(1, 1, 1, 2), upd(2, 5, 1, 4)], schemas.TIER_UPDATES), landed, "a")
    S.stream_latest_tier_counts(spark, str(landed), root, max_files_per_trigger=1)
    # A late report (older time) and a repeated row land after a restart.
    land(spark.createDataFrame([upd(3, 3, 1, 9), upd(2, 5, 1, 4), upd(4, 2, 2, 1)], schemas.TIER_UPDATES),
          landed, "b")
    S.stream_latest_tier_counts(spark, str(landed), root, max_files_per_trigger=1)
    got = {(r.game_id, r.tier_number): (r.update_id, r.paid_prizes)
           for r in S.latest_tier_counts(spark, root).collect()}
    assert got == {(1, 1): (2, 4), (1, 2): (4, 1)}


def test_daily_claims_stream_equals_batch_with_late_responses(spark, tmp_path):
    responses = _responses(spark)
    landed = tmp_path / "landed"
    # The response fetched first lands last, so it arrives after its successors.
    late = responses.filter("response_id in (1, 5)")
    early = responses.filter("response_id not in (1, 5)")
    land(early, landed, "a")
    root = str(tmp_path / "out")
    S.stream_daily_claims(spark, str(landed), root, max_files_per_trigger=1)
    land(late, landed, "b")
    S.stream_daily_claims(spark, str(landed), root, max_files_per_trigger=1)
    got = S.daily_claims_table(spark, root)
    assert same_bag(rows_of(got), rows_of(H.daily_claims_per_game(responses)))
