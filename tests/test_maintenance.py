"""Deletes, id changes and tier-count merges, checked against a plain sequential replay."""

import datetime as dt
import random

from tierwise import schemas
from tierwise.plans import maintenance as M

TS = dt.datetime(2024, 1, 1)
LOAD = "ld"


def _games(spark, ids):
    rows = [(i, f"g{i}", f"id{i}", TS, 5, "1 in 4", 1000, TS, TS, LOAD) for i in ids]
    return spark.createDataFrame(rows, schemas.GAMES)


def _tiers(spark, spec):
    rows = [(tid, gid, n, 10, 10, 5, 5, "p", "cash", TS, TS, load)
            for tid, gid, n, load in spec]
    return spark.createDataFrame(rows, schemas.PRIZE_TIERS)


def _requests(spark, spec):
    rows = [(rid, TS + dt.timedelta(hours=h), action, g, new) for rid, h, action, g, new in spec]
    return spark.createDataFrame(rows, schemas.MAINTENANCE_REQUESTS)


GAME_IDS = [1, 2, 3, 4, 5, 6]
TIER_SPEC = [(10, 1, 1, LOAD), (11, 1, 2, LOAD), (20, 2, 1, LOAD), (30, 3, 1, "other"),
             (40, 4, 1, LOAD), (50, 5, 1, LOAD), (90, 9, 1, LOAD)]
REQUESTS = [
    (100, 1, "rekey", 1, 7),        # 1 -> 7
    (101, 2, "rekey", 7, 8),        # chain: 7 -> 8
    (102, 3, "rekey", 2, 3),        # 3 exists: id_taken
    (103, 4, "rekey", 4, None),     # missing_new_id
    (104, 5, "delete", 8, None),    # deletes the game that started as 1
    (105, 6, "delete", 8, None),    # already gone: unknown_game
    (106, 7, "rekey", 5, 6),        # 6 exists: id_taken
    (107, 8, "delete", 6, None),
    (108, 9, "rekey", 5, 6),        # now free
    (109, 10, "rekey", 99, 1),      # unknown_game
    (110, 10, "Delete", 2, None),   # action text is compared exactly
    (111, 11, "rekey", 3, 11),      # cycle 3 -> 11 -> 3
    (112, 12, "rekey", 11, 3),
]


def _replay(game_ids, requests, actions=("delete", "rekey")):
    """Apply requests one by one to a dict of current id -> original id."""
    current = {g: g for g in game_ids}
    fates = {}
    for rid, _, action, g, new in sorted(requests, key=lambda r: (r[1], r[0])):
        if action not in actions:
            continue
        if action == "delete":
            fates[rid] = (True, None) if current.pop(g, None) is not None else (False, "unknown_game")
        elif action == "rekey":
            if new is None:
                fates[rid] = (False, "missing_new_id")
            elif g not in current:
                fates[rid] = (False, "unknown_game")
            elif new in current and new != g:
                fates[rid] = (False, "id_taken")
            else:
                current[new] = current.pop(g)
                fates[rid] = (True, None)
        else:
            fates[rid] = (False, "unknown_action")
    return fates, current


def test_apply_requests_matches_a_sequential_replay(spark):
    games, tiers = _games(spark, GAME_IDS), _tiers(spark, TIER_SPEC)
    applied = M.apply_requests(games, tiers, _requests(spark, REQUESTS))
    fates, current = _replay(GAME_IDS, REQUESTS, actions=("delete", "rekey", "Delete"))
    got = {r.request_id: (r.applied, r.reason) for r in applied.fates.collect()}
    assert got == fates
    assert sorted(r.game_id for r in applied.games.collect()) == sorted(current)
    final_of = {orig: cur for cur, orig in current.items()}
    exp_tiers = sorted((tid, final_of.get(g, g)) for tid, g, _, _ in TIER_SPEC
                       if g in final_of or g not in GAME_IDS)
    assert sorted((r.prize_tier_id, r.game_id) for r in applied.tiers.collect()) == exp_tiers


def test_settled_requests_equal_a_replay(spark):
    rnd = random.Random(8)
    # Random requests on few ids, then a chain of changes of a stored game and one of a game that isn't there.
    spec = [(k, rnd.randint(0, 30), rnd.choice(["rekey", "rekey", "rekey", "delete", "other"]), rnd.randint(1, 40),
             rnd.choice([None, *range(1, 41)])) for k in range(150)]
    spec += [(1000 + k, 40 + k, "rekey", start + k, start + k + 1) for start in (100, 300) for k in range(60)]
    spec = [(k, *rest) for k, (_, *rest) in enumerate(spec)]
    ids = [*range(1, 20), 100]
    settled = M.settle_requests(_requests(spark, spec), _games(spark, ids))
    fates, _ = _replay(ids, spec, actions=("delete", "rekey", "other"))
    assert {r.request_id: (r.applied, r.reason) for r in settled.collect()} == fates


def test_cascade_rekey_ignores_deletes(spark):
    games, tiers = _games(spark, GAME_IDS), _tiers(spark, TIER_SPEC)
    applied = M.cascade_rekey(games, tiers, _requests(spark, REQUESTS))
    _, current = _replay(GAME_IDS, REQUESTS, actions=("rekey",))
    moved = {r.old_id: (r.new_id, r.tiers_moved) for r in M.moved_games(applied, tiers).collect()}
    tier_count = {}
    for _, g, _, _ in TIER_SPEC:
        tier_count[g] = tier_count.get(g, 0) + 1
    assert moved == {orig: (cur, tier_count.get(orig, 0)) for cur, orig in current.items() if cur != orig}
    assert M.unique_ids_hold(applied.games)


def test_resolve_rekey_chains_follows_time_order(spark):
    got = {r.start_id: (r.final_id, r.hops) for r in M.resolve_rekey_chains(_requests(spark, REQUESTS)).collect()}
    # 1 -> 7 -> 8; 2 -> 3 -> 11 -> 3 (requests 111 and 112 come after 102); 5 -> 6 by 106.
    assert got[1] == (8, 2)
    assert got[2] == (3, 3)
    assert got[5] == (6, 1)
    assert 7 not in got and 11 not in got
    assert got[99] == (1, 1)


def test_long_chain_resolves_in_few_rounds(spark):
    spec = [(1000 + i, i, "rekey", i, i + 1) for i in range(1, 40)]
    got = M.resolve_rekey_chains(_requests(spark, spec)).collect()
    assert [(r.start_id, r.final_id, r.hops) for r in got] == [(1, 40, 39)]


def test_cascade_delete_removes_tiers_of_any_load(spark):
    games, tiers = _games(spark, GAME_IDS), _tiers(spark, TIER_SPEC)
    reqs = _requests(spark, [(1, 1, "delete", 3, None), (2, 2, "delete", 3, None),
                             (3, 3, "delete", 77, None), (4, 4, "rekey", 1, 50)])
    removed, games_left, tiers_left = M.cascade_delete(games, tiers, reqs)
    assert sorted(map(tuple, removed.collect())) == [("games", 3), ("prize_tiers", 30)]
    assert games_left.count() == len(GAME_IDS) - 1
    assert tiers_left.count() == len(TIER_SPEC) - 1


def _updates(spark, spec):
    rows = [(uid, TS + dt.timedelta(days=d), g, n, tot, paid, rem) for uid, d, g, n, tot, paid, rem in spec]
    return spark.createDataFrame(rows, schemas.TIER_UPDATES)


UPDATES = [
    (1, 1, 1, 1, 10, 6, 4),
    (2, 3, 1, 1, 10, 7, 3),          # latest for (1, 1)
    (3, 2, 1, 1, 10, 8, 2),          # late arrival, older time
    (4, 3, 1, 2, 10, 5, 5),          # same counts as stored: not changed
    (5, 4, 1, 2, 10, 12, -2),        # broken count rules: refused
    (6, 1, 3, 1, 10, 1, 9),          # tier of an uncommitted load: unknown
    (7, 1, 2, 9, 10, 1, 9),          # no such tier
    (2, 3, 1, 1, 10, 7, 3),          # repeated row
]


def test_tier_updates_merge(spark, tmp_path):
    games, tiers = _games(spark, GAME_IDS), _tiers(spark, TIER_SPEC)
    updates = _updates(spark, UPDATES)
    latest = {(r.game_id, r.tier_number): r.update_id
              for r in M.latest_tier_updates(games, tiers, updates).collect()}
    assert latest == {(1, 1): 2, (1, 2): 4}
    load_ts = dt.datetime(2025, 1, 1)
    touched = {r.prize_tier_id: (r.changed, r.updated_at)
               for r in M.touch_updated_at(games, tiers, updates, load_ts).collect()}
    assert touched == {10: (True, load_ts), 11: (False, TS)}
    wh = M.Warehouse(spark, str(tmp_path / "wh"))
    merged = {r.prize_tier_id: r for r in M.upsert_tier_counts(games, tiers, updates, load_ts, wh).collect()}
    assert (merged[10].paid_prizes, merged[10].prizes_remaining, merged[10].updated_at) == (7, 3, load_ts)
    assert (merged[11].paid_prizes, merged[11].updated_at) == (5, TS)
    assert 30 not in merged
    refused = {r.update_id: r.reason for r in spark.read.parquet(wh.path("tier_update_quarantine")).collect()}
    assert refused[6] == refused[7] == M.UNKNOWN_TIER
    assert refused[5]


def test_upsert_twice_changes_nothing(spark, tmp_path):
    games, tiers = _games(spark, GAME_IDS), _tiers(spark, TIER_SPEC)
    updates = _updates(spark, UPDATES)
    load_ts = dt.datetime(2025, 1, 1)
    wh = M.Warehouse(spark, str(tmp_path / "a"))
    M.upsert_tier_counts(games, tiers, updates, load_ts, wh).collect()
    once = spark.read.parquet(wh.path("prize_tiers_merged"))
    again = M.touch_updated_at(games, once, updates, dt.datetime(2025, 2, 1)).filter("changed")
    assert again.count() == 0
