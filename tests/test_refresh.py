"""Stored games refreshed from newer details."""

import datetime as dt

import pytest

from feed import ABSENT, detail, tier
from tierwise import schemas
from tierwise.operators import analytics as A
from tierwise.plans import refresh as R
from tierwise.plans.warehouse import Warehouse
from test_analytics import LOAD, TS, _games, _tiers

NOW = dt.datetime(2025, 3, 1)
DAY = dt.timedelta(days=1)


def _body(game_id, **changes):
    return detail(**{"massGameID": game_id, "gameIdentifier": "other", **changes})


@pytest.fixture(scope="module")
def details(spark):
    tiers = [tier(tierNumber=1, prizeAmount=1000, totalPrizes=160, paidPrizes=140, prizesRemaining=20),
             tier(tierNumber=7)]
    found = [
        (1, 9, _body(1, prizeTiers=tiers, odds=None)),
        (2, 8, _body(1, gameName="Older")),
        (3, 10, _body(1, prizeTiers=[tier(), tier()])),               # newest, but lists a tier twice
        (4, 9, _body(2, gameName=ABSENT, startDate=ABSENT, ticketCost=ABSENT, prizeTierInfo=ABSENT)),
        (5, -1, _body(3, gameName="Before the load")),
        (6, 9, _body(77)),                                            # not stored
        (7, 9, _body(4, gameName="Dry Well 2  ")),
        (8, 9, _body(4, gameName="Dry Well 3  ")),                    # same time, greater response id
    ]
    rows = [(k, 1, k, 0, TS + days * DAY, TS, 200, body) for k, days, body in found]
    return spark.createDataFrame(rows + rows[:2], schemas.DETAIL_RESPONSES)


@pytest.fixture()
def warehouse(spark, tmp_path):
    out = Warehouse(spark, str(tmp_path))
    out.append("games", _games(spark))
    out.append("prize_tiers", _tiers(spark, extra=[(1, 2, 1, 10, 0, 10, "ld-failed")]))
    return out


def _all(warehouse):
    return [sorted(map(tuple, warehouse.table(t).collect()), key=str) for t in ("games", "prize_tiers")]


def test_newer_details_replace_values_and_tiers(spark, details, warehouse):
    before = {r.game_id: r for r in warehouse.table("games").collect()}
    got = R.refresh_stored_games(details, warehouse, NOW).collect()
    assert sorted((r.game_id, r.tier_number, r.response_id) for r in got) == [(1, 1, 1), (1, 7, 1), (2, 1, 4), (4, 1, 8)]
    games = {r.game_id: r for r in warehouse.table("games").collect()}
    assert set(games) == set(before)
    one, two = games[1], games[2]
    assert (one.game_name, one.game_identifier, one.odds, one.amount_printed, one.updated_at) \
        == ("Lucky Seven", "gold-rush", "1 in 4.00", 12000, NOW)
    assert (two.game_name, two.start_date, two.ticket_cost, two.odds, two.amount_printed) \
        == ("blue moon", before[2].start_date, 5, "1 in 4.00", 20000)
    assert games[3] == before[3] and games[4].game_name == "Dry Well 3  "

    stored = {r.prize_tier_id: r for r in warehouse.table("prize_tiers").collect()}
    assert (stored[1].paid_prizes, stored[1].updated_at) == (140, NOW)
    assert 2 not in stored and stored[8].load_id == "ld-failed"       # no longer listed; of another load
    new = [r for r in stored.values() if r.prize_tier_id > 8]
    assert [(r.game_id, r.tier_number, r.prize_tier_id, r.load_id) for r in new] == [(1, 7, 9, LOAD)]


def test_a_second_run_changes_nothing(spark, details, warehouse):
    R.refresh_stored_games(details, warehouse, NOW)
    after = _all(warehouse)
    R.refresh_stored_games(details, warehouse, NOW + DAY)
    assert _all(warehouse) == after
    # A clock that runs behind the feed makes the same details look new; no row changes for that.
    again = R.refreshed_tables(warehouse.table("games"), warehouse.table("prize_tiers"),
                               R.newest_details(details, warehouse.table("games").select(
                                   "game_id", R.F.lit(TS).alias("known_at"))), NOW + DAY)
    assert [sorted(map(tuple, t.select(schemas.TABLES[n].names).collect()), key=str)
            for t, n in zip(again, ("games", "prize_tiers"))] == after


def test_readers_see_the_old_state_until_both_tables_are_written(spark, details, warehouse, monkeypatch):
    before = _all(warehouse)

    def stop(*args):
        raise OSError("stopped")

    monkeypatch.setattr(type(spark), "createDataFrame", stop)         # the pointer is written last
    with pytest.raises(OSError):
        R.refresh_stored_games(details, warehouse, NOW)
    monkeypatch.undo()
    assert _all(warehouse) == before
    R.refresh_stored_games(details, warehouse, NOW)
    visible = A.visible_prize_tiers(warehouse.table("games"), warehouse.table("prize_tiers"))
    assert {r.tier_number for r in visible.where("game_id = 1").collect()} == {1, 7}
