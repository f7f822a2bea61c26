"""Loads that record what they decided, over responses that land in parts."""

import pytest

from test_load import ENTRIES, candidates, feed, warehouse  # noqa: F401
from tierwise import queries as Q
from tierwise.plans import ledger
from tierwise.plans import load as L

LANDED = {k for k, (body, _) in enumerate(ENTRIES) if body}


def _fates(df):
    return {r.pos: (r.outcome, r.reason) for r in df.collect()}


def test_each_response_is_decided_once(spark, feed, warehouse, monkeypatch):  # noqa: F811
    catalog, details = feed
    first = _fates(ledger.load_new_responses(spark, catalog, details.where("pos >= 8"), warehouse))
    assert set(first) == {p for p in LANDED if p >= 8} and first[11] == ("loaded", None)
    second = _fates(ledger.load_new_responses(spark, catalog, details.union(details), warehouse))
    assert set(second) == LANDED - set(first)
    assert second[0] == ("skipped", None) and second[1] == ("rejected", "constraint") and second[2][0] == "loaded"
    # Deciding everything again over the grown tables finds no game that is missing.
    assert L.plan_load(catalog, details, warehouse.table("games")).loaded().isEmpty()

    decoded = []
    plain = L.entry_details
    monkeypatch.setattr(L, "entry_details", lambda c, d: decoded.append((c.count(), d.count())) or plain(c, d))
    assert ledger.load_new_responses(spark, catalog, details, warehouse).isEmpty() and decoded == [(0, 0)]
    rejects = {(r.fetch_id, r.pos) for r in warehouse.appended("quarantine").collect()}
    assert (2, None) in rejects and len(rejects) == warehouse.appended("quarantine").count()


def test_a_stopped_load_is_decided_again(spark, feed, warehouse, monkeypatch):  # noqa: F811
    append = warehouse.append

    def stop_at_games(name, df):
        if name == "games":
            raise OSError("stopped")
        append(name, df)

    monkeypatch.setattr(warehouse, "append", stop_at_games)
    with pytest.raises(OSError):
        ledger.load_new_responses(spark, *feed, warehouse)
    assert warehouse.appended(ledger.RESPONSES).count() == len(LANDED)
    monkeypatch.setattr(warehouse, "append", append)
    again = _fates(ledger.load_new_responses(spark, *feed, warehouse))
    assert set(again) == LANDED and again[0] == ("loaded", None)
    assert sorted(r.game_id for r in warehouse.table("games").where("game_id > 6").collect()) == [7, 9, 13]


def test_two_loads_store_what_the_records_say(spark, sf0001):
    rows = Q.load_new_responses(spark, sf0001).collect()
    assert rows and len({r.response_id for r in rows}) == len(rows)
    assert {r.outcome for r in rows} <= {"loaded", "skipped", "rejected"}
    assert all((r.reason is None) == (r.outcome != "rejected") for r in rows)
