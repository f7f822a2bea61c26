"""The integrity rules and the incremental load over one catalog run that breaks each rule once."""

import json

import pytest
from pyspark.sql import functions as F

from feed import catalogs, detail, land, responses, tier
from test_analytics import _games, _tiers
from tierwise.operators import constraints as C
from tierwise.plans import appends
from tierwise.plans import load as L
from tierwise.plans.warehouse import Warehouse
from tierwise.sources import details as D
from tierwise.streaming import jobs as S


def _body(game_id, **changes):
    return detail(**{"massGameID": game_id, "gameIdentifier": f"game-{game_id}", **changes})


def _counts(total, paid, remaining, number=1):
    return tier(tierNumber=number, totalPrizes=total, paidPrizes=paid, prizesRemaining=remaining)


#: Each entry's detail, and what becomes of it: loaded, skipped, the rules it breaks, or why it has no game.
ENTRIES = [
    (_body(7, prizeTiers=[tier(), tier(tierNumber=2)]), "loaded"),
    (_body(8, gameName=None), ["not_null:game_name"]),
    (_body(9, gameName="n" * 100 + "  "), "loaded"),
    (_body(10, gameName="n" * 101), ["length:game_name"]),
    (_body(11, prizeTiers=[_counts(10, 11, -1)]), ["paid_not_above_total", "remaining_not_negative"]),
    (_body(12, prizeTiers=[_counts(10, 4, 5)]), ["balance"]),
    (_body(13, prizeTiers=[_counts(10, -1, 11)]), "loaded"),
    (_body(1, prizeTiers=[tier(tierNumber=3)]), "skipped"),
    (_body(14, gameIdentifier="CAFÉ-CASH "), ["unique_identifier"]),
    (_body(15, prizeTiers=[tier(), tier()]), ["unique_tier"]),
    (_body(16, prizeTiers=[tier(), _counts(10, 4, 5, 2)]), ["balance"]),
    (_body(7), "skipped"),
    (None, "fetch_failed"),
    ((500, _body(18)), "fetch_failed"),
    (_body(19)[:-5], "bad_json"),
]


@pytest.fixture(scope="module")
def feed(spark):
    catalog = json.dumps([{"massGameID": k + 1} for k in range(len(ENTRIES))])
    return catalogs(spark, catalog, "[]"), responses(spark, [b for b, _ in ENTRIES])


@pytest.fixture()
def warehouse(spark, tmp_path):
    out = Warehouse(spark, str(tmp_path))
    out.append("games", _games(spark))
    out.append("prize_tiers", _tiers(spark))
    return out


@pytest.fixture(scope="module")
def candidates(feed):
    return L.candidates_of(L.entry_details(*feed)).checkpoint()


def test_outcome_of_every_entry(spark, feed):
    decision = L.plan_load(*feed, _games(spark))
    found = {r.pos: r for r in decision.outcomes().collect()}
    assert found.pop(None).reason == "empty_catalog" and len(found) == len(ENTRIES)
    for pos, (_, expected) in enumerate(ENTRIES):
        r = found[pos]
        got = r.outcome if r.outcome != "rejected" else r.violations if r.reason == "constraint" else r.reason
        assert got == expected, pos
    counts = {(r.fetch_id, r.reason): r.reject_count for r in appends.reject_reason_counts(decision.outcomes()).collect()}
    assert counts == {(1, "constraint"): 7, (1, "fetch_failed"): 2, (1, "bad_json"): 1, (2, "empty_catalog"): 1}


def test_each_rule_alone(spark, candidates):
    games = _games(spark)
    broken = lambda df, column: {r.response_id - 1000: r[column] for r in df.collect()}
    assert broken(C.check_not_null(candidates), "violations") == {1: ["not_null:game_name"]}
    assert broken(C.check_lengths(candidates), "violations") == {3: ["length:game_name"]}
    assert broken(C.check_unique_tier(candidates), "repeated") == {9: [1]}
    assert broken(C.check_prize_counts(D.flatten_tiers(candidates)), "violations") \
        == {4: ["paid_not_above_total", "remaining_not_negative"], 5: ["balance"], 10: ["balance"]}
    assert broken(C.check_unique_identifier(candidates, games), "clash_ids") == {8: [3]}
    assert {r.response_id - 1000: (r.in_stored, r.earlier_in_batch) for r in C.check_primary_keys(candidates, games).collect()} \
        == {7: (True, False), 11: (False, True)}
    orphan = _tiers(spark, extra=[(99, 1, 1, 10, 0, 10)])
    assert [r.game_id for r in C.check_foreign_key(games, orphan).collect()] == [99]
    assert sorted(r.game_id for r in appends.new_games(candidates, games).collect()) == [*range(7, 17)]
    assert [r.game_id for r in appends.game_exists(candidates, games).where("stored").collect()] == [1]


def test_tier_rules_read_the_tiers_once_for_each_rule(spark):
    counts = "tiers array<struct<tier_number:int,total_prizes:int,paid_prizes:int,prizes_remaining:int>>"
    rows = [([(3, 5, 6, -1), (1, 5, 1, 3), (3, 5, 5, 0), (1, 5, 5, 0), (3, 5, 5, 0), (2, None, 1, 1)],),
            ([(None, 1, 1, 0), (None, 1, 1, 0), (7, 1, 1, 0)],), ([],)]
    found = spark.createDataFrame(rows, counts).select(C.repeated_tier_numbers(), C.tier_count_labels()).collect()
    assert [tuple(r) for r in found] == [
        ([1, 3], ["balance", "paid_not_above_total", "remaining_not_negative"]), ([], []), ([], [])]
    # Tiers that were read anew for each of them would take time that grows with the square of their number.
    assert str(C.repeated_tier_numbers()).count("tiers") == 1


def test_interrupted_load_is_finished_once_by_a_rerun(spark, feed, warehouse):
    with pytest.raises(L.LoadInterrupted):
        L.run_load(spark, *feed, warehouse, stop_after_tiers=True)
    assert warehouse.table("games").count() == 6
    result = L.run_load(spark, *feed, warehouse)
    games = {r.game_id: r for r in warehouse.table("games").collect()}
    assert sorted(games) == [1, 2, 3, 4, 5, 6, 7, 9, 13] and games[9].game_name == "n" * 100
    assert {(r.game_id, r.visible_game, r.visible_tiers) for r in appends.load_visibility(result, warehouse).collect()} \
        >= {(7, True, 2), (9, True, 1), (13, True, 1), (16, False, 0)}
    ids = [r.prize_tier_id for r in result.tiers.orderBy("fetch_id", "pos", "tier_pos").collect()]
    assert ids == [*range(ids[0], ids[0] + 4)] and ids[0] == 12      # after 7 stored tiers and 4 of the stopped load
    assert {r.load_id for r in warehouse.table("games").where("game_id > 6").collect()} == {result.load_id}
    again = L.run_load(spark, *feed, warehouse)
    assert again.loaded.count() == 0 and warehouse.table("games").count() == 9
    assert warehouse.appended("quarantine").count() == 11


def test_failing_load_keeps_the_games_before_the_first_error(spark, feed, warehouse):
    with pytest.raises(ValueError, match="constraint"):
        L.run_load(spark, *feed, warehouse, on_error="fail")
    assert [r.game_id for r in warehouse.table("games").where("game_id > 6").collect()] == [7]


def test_direct_appends(spark, candidates, warehouse):
    tiers = appends.append_prize_tiers(spark, candidates, warehouse).collect()
    assert [(r.game_id, r.tier_number) for r in tiers] == [(1, 3)]   # no other game is stored
    games = appends.append_games(spark, candidates, warehouse).collect()
    assert sorted(r.game_id for r in games) == [7, 9, 11, 12, 13, 15, 16]


def test_stream_loads_what_one_load_would(spark, feed, warehouse, tmp_path):
    catalog, details = feed
    landed = tmp_path / "landed"
    for part in ("pos < 2", "pos >= 8", "pos between 2 and 7"):      # the last file is late, after a restart
        land(details.where(part), landed, part.replace(" ", ""))
        S.stream_incremental_load(spark, catalog, str(landed), warehouse, max_files_per_trigger=1)
    assert sorted(r.game_id for r in S.streamed_loads(warehouse).collect()) == [7, 9, 13]
    rejects = {r.pos for r in warehouse.appended("quarantine").collect()}
    assert rejects == {None} | {k for k, (body, fate) in enumerate(ENTRIES) if body and fate not in ("loaded", "skipped")}


def test_copies_go_before_the_decoding(spark):
    landed = responses(spark, [detail(), "null"])
    decoded = L.decoded_responses(landed.unionByName(landed))
    assert sorted((r.pos, r.accepted) for r in decoded.collect()) == [(0, True), (1, False)]
    plan = decoded._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("ArrowEvalPython") < plan.index("Aggregate [fetch_id")


def test_entries_meet_their_responses_before_the_decoding(spark):
    catalog = catalogs(spark, json.dumps([{"massGameID": k} for k in (1, 2, 0, 4, 5, 6)]))
    landed = responses(spark, [detail(), None, detail(), "null", (500, "down"), "no text"])
    landed = landed.withColumn("body", F.when(F.col("pos") != 5, F.col("body")))
    unasked = landed.where("pos = 0").withColumn("fetch_id", F.lit(None).cast("long"))
    entries = L.entry_details(catalog, landed.unionByName(landed).unionByName(unasked))
    assert sorted((r.pos, r.requested_id, r.response_id, r.game_id, r.reason, r.body) for r in entries.collect()) == [
        (0, 1, 1000, 7, None, None), (1, 2, None, None, "fetch_failed", None), (3, 4, 1003, None, "bad_json", "null"),
        (4, 5, 1004, None, "fetch_failed", "down"), (5, 6, 1005, None, "bad_json", None)]
    # A join after the decoding would shuffle the decoded rows, with all their tiers, once more.
    plan = entries._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("ArrowEvalPython [run(") < plan.index("Join LeftOuter")


def test_filters_on_candidates_stay_above_the_decoding(spark, feed):
    plan = L.candidates_of(L.entry_details(*feed)).select("game_id")._jdf.queryExecution().optimizedPlan().toString()
    # Rewritten into the decoding expressions, the filter would read each start date many times.
    assert plan.count("RLIKE(") == 1


def test_identifiers_that_clash(spark):
    rows = [(1, 7, "Café"), (2, 8, None), (3, 9, None), (4, 7, "CAFE "), (5, 8, "cafe"), (6, None, "cafe"), (7, 9, ""), (8, 7, " ")]
    candidates = spark.createDataFrame([(*r, r[0]) for r in rows], "response_id long, game_id long, game_identifier string, order long")
    games = spark.createDataFrame([(3, None), (4, "CAFÉ"), (4, "CAFÉ")], "game_id long, game_identifier string")
    found = {r.response_id: r.clash_ids for r in C.check_unique_identifier(candidates, games).collect()}
    assert found == {1: [4], 4: [4], 5: [4, 7], 8: [9]}
