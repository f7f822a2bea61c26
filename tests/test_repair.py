"""Stored tables cleaned of rows that break a rule. All games here are made up."""

import datetime as dt

import pytest

from tierwise import schemas
from tierwise.operators import constraints as C
from tierwise.plans.repair import repair_stored_tables
from tierwise.plans.warehouse import Warehouse
from test_analytics import LOAD, TS, _games, _tiers

DAY = dt.timedelta(days=1)


def _game(game_id, identifier, created=TS, name="Some Game", load=LOAD):
    return (game_id, name, identifier, dt.datetime(2024, 1, 2), 5, None, None, created, created, load)


@pytest.fixture()
def warehouse(spark, tmp_path):
    more = spark.createDataFrame([
        _game(10, "ÉCLAIR  ", TS + DAY), _game(11, "eclair", TS), _game(12, "Eclair", TS),     # 11 stays: oldest, smallest id
        _game(13, "faulty", TS), _game(14, "FAULTY", TS + DAY),                               # 13 has a faulty tier, so 14 stays
        _game(15, "no-name", name=None), _game(16, "Æon"), _game(17, "aeon"),                 # different letters
    ], schemas.GAMES)
    tiers = _tiers(spark, extra=[
        (10, 1, 5, 10, 4, 6), (13, 1, 5, 10, 4, 7), (13, 2, 5, 10, 4, 6), (15, 1, 5, 10, 4, 6),
        (1, 1, 5, 10, 11, -1, "ld-failed"), (99, 1, 5, 10, 4, 6), (11, 1, 5, 10, 4, 6)])
    out = Warehouse(spark, str(tmp_path))
    out.append("games", _games(spark).unionByName(more))
    out.append("prize_tiers", tiers)
    return out


def _all(warehouse):
    return [{r[0]: r for r in warehouse.table(t).select(schemas.TABLES[t].names).collect()} for t in ("games", "prize_tiers")]


def test_rows_that_break_a_rule_go_with_a_reason(warehouse):
    games, tiers = _all(warehouse)
    got = {(r.relation, r.row_id): r.reason for r in repair_stored_tables(warehouse).collect()}
    assert got == {
        ("games", 10): "unique_identifier", ("games", 12): "unique_identifier", ("games", 13): "constraint",
        ("games", 15): "constraint", ("prize_tiers", 8): "game_removed", ("prize_tiers", 9): "game_removed",
        ("prize_tiers", 10): "game_removed", ("prize_tiers", 11): "game_removed", ("prize_tiers", 12): "uncommitted",
        ("prize_tiers", 13): "foreign_key"}
    kept_games, kept_tiers = _all(warehouse)
    assert kept_games == {k: r for k, r in games.items() if ("games", k) not in got}
    assert kept_tiers == {k: r for k, r in tiers.items() if ("prize_tiers", k) not in got}
    for name, rows in (("games", games), ("prize_tiers", tiers)):
        assert {tuple(r) for r in warehouse.quarantined(name).collect()} \
            == {(*rows[k], reason) for (relation, k), reason in got.items() if relation == name}


def test_nothing_is_left_to_repair(warehouse):
    repair_stored_tables(warehouse)
    assert C.stored_integrity_audit(warehouse.table("games"), warehouse.table("prize_tiers")).isEmpty()
    path = warehouse.path("games")
    assert repair_stored_tables(warehouse).isEmpty() and warehouse.path("games") == path


def test_a_stop_leaves_tables_and_quarantine_as_they_were(spark, warehouse, monkeypatch):
    before = _all(warehouse)

    def stop(*args):
        raise OSError("stopped")

    monkeypatch.setattr(type(spark), "createDataFrame", stop)         # the pointer is written last
    with pytest.raises(OSError):
        repair_stored_tables(warehouse)
    monkeypatch.undo()
    assert _all(warehouse) == before and warehouse.quarantined("games") is None
    repair_stored_tables(warehouse)
    assert warehouse.quarantined("games").count() == 4                # not twice


def test_empty_tables(spark, tmp_path):
    out = Warehouse(spark, str(tmp_path))
    assert repair_stored_tables(out).isEmpty()
