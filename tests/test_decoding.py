"""Decoding of catalogs and details, and print runs in text, against results worked out by hand."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from feed import ABSENT, DETAIL, catalogs, detail, nodes, responses, tier
from tierwise.functions import binding as B
from tierwise.functions.extract import printed_tickets, printed_tickets_loose
from tierwise.functions.text import fold_key
from tierwise.sources import catalog as C
from tierwise.sources import details as D

COUNT = nodes({"value": "approximately 12,000 tickets"})


def test_print_runs_in_text(spark):
    cases = [
        ("based on the sale of approximately 18,144,000 tickets.", 18144000, 18144000), ("3,000,000", 3000000, 3000000),
        ("APPROXIMATELY 1,000 TICKETS", 1000, 1000), ("approximately 999 tickets", None, None),
        ("1,000,000,000", 1000000000, 1000000000), ("1,000,000,001", None, None), ("3,000,000,000", None, None),
        ("1,2,3,4", 1234, 1234), (",,,", None, None), ("We printed 250,000 tickets", None, 250000),
        ("based on sale of approximately 7,500 cards", None, 7500),
        ("approximately 5 tickets or approximately 8,000 tickets", None, None),
        ("approximately 5 tickets from a sale of approximately 8,000 tickets", None, 8000),
        ("approximately 5,000 tickets", 5000, 5000), ("", None, None), (None, None, None)]
    rows = spark.createDataFrame(cases, "text string, strict int, loose int")
    for r in rows.select("*", printed_tickets(rows.text).alias("a"), printed_tickets_loose(rows.text).alias("b")).collect():
        assert (r.a, r.b) == (r.strict, r.loose), r.text


def test_details(spark):
    plain = detail()
    cases = [
        (plain, 12000),
        (detail(**{k: ABSENT for k in DETAIL if k != "prizeTierInfo"},
                **{k.upper(): v for k, v in DETAIL.items() if k != "prizeTierInfo"}), 12000),
        (detail(prizeTierInfo=ABSENT, secondChanceInfo=COUNT), 12000),
        (detail(prizeTierInfo=ABSENT, PrizeTierInfo=COUNT), None),
        (detail(prizeTierInfo=nodes(), secondChanceInfo=COUNT), None),
        (detail(prizeTierInfo=nodes(), amountPrinted=12), 12),
        (detail(prizeTierInfo={"text": {"content": [{"content": []}, {"content": [{"value": "3,000"}]}]}}), None),
        (detail(prizeTierInfo=nodes({"value": None}, {"value": "3,000"}, {"value": "4,000"}, {})), 3000),
        (detail(massGameID=ABSENT, odds=ABSENT), 12000),
        (plain[:-1] + ', "x": 1, "x": 2, "y": {"z": 1, "z": 2}}', 12000),     # only unknown keys repeat
        (" \n" + plain + " \n", 12000),
        (detail(prizeTierInfo=nodes({}, {"value": "3,000"})), D.BAD_RICH_TEXT),
        (detail(prizeTierInfo=nodes({"value": 3000})), D.BAD_RICH_TEXT),
        (detail(prizeTierInfo=None, secondChanceInfo=COUNT), D.BAD_RICH_TEXT),
        (detail(prizeTierInfo={"text": {"content": []}}), D.BAD_RICH_TEXT),
        *((detail(prizeTiers=v), D.NO_TIERS) for v in (ABSENT, [], None, [None])),
        *((detail(ticketCost=v), D.BAD_JSON) for v in ("5", 5.5, None, 2 ** 31)),
        (detail(startDate="03/04/2025"), D.BAD_JSON), (detail(gameName=5), D.BAD_JSON), (detail(GAMENAME="b"), D.BAD_JSON),
        (plain[:-1] + ', "odds": "5"}', D.BAD_JSON),
        (plain.replace('"tierNumber": 1', '"tierNumber": 1, "tierNumber": 1'), D.BAD_JSON),
        (detail(prizeTiers=[tier(paidPrizes="4")]), D.BAD_JSON),
        *((b, D.BAD_JSON) for b in (plain[:-9], "null", "[]", "", plain + " junk", plain + plain, plain + "]", plain + ", 1")),
    ]
    found = D.decode_details(responses(spark, [b for b, _ in cases])).collect()
    assert len(found) == len(cases)
    for r in found:
        body, expected = cases[r.pos]
        reason = expected if isinstance(expected, str) else None
        assert (r.accepted, r.detail_reason) == (reason is None, reason), body
        assert reason or r.printed == expected, body
    first, absent = (next(r for r in found if r.pos == k) for k in (0, 8))
    assert (first.game_id, first.start_date, first.tiers[0].type_of_win) == (7, dt.datetime(2024, 7, 2), "cash")
    assert (absent.game_id, absent.odds) == (0, "")


def test_tiers_take_the_games_id(spark):
    rows = D.flatten_prize_tiers(responses(spark, [detail(prizeTiers=[tier(), tier(tierNumber=2)]), "null"])).collect()
    assert sorted((r.game_id, r.tier_pos, r.tier_number) for r in rows) == [(7, 0, 1), (7, 1, 2)]


def test_key_types_and_defaults(spark):
    bodies = ['{"ODDS": "5", "gameName": null, "ticketCost": 5.5, "prizeTiers": [], "startDate": {}, "x": 1, "x": 2}',
              '{"odds": 1, "odds": 2, "gameIdentifier": true}', '{"odds": 1} junk', "[]", (404, "{}"), detail()]
    landed = responses(spark, bodies)
    found = {(r.response_id - 1000, r.field): r.json_type for r in D.json_fields_any_case(landed).where("response_id < 1005").collect()}
    assert found == {(0, "odds"): "string", (0, "gameName"): "null", (0, "ticketCost"): "number", (0, "prizeTiers"): "array",
                     (0, "startDate"): "object", (1, "odds"): "repeated", (1, "gameIdentifier"): "boolean"}
    assert [(r.response_id, r.defaulted) for r in D.field_defaults(landed).collect()] == [(1005, ["amountPrinted"])]


def test_start_dates(spark):
    noon = dt.datetime(2024, 7, 2, 12)
    cases = [("2024-07-02", dt.datetime(2024, 7, 2)), ("2024-07-02T12:00", noon), ("2024-07-02T14:00:00+02:00", noon),
             ("2024-07-02T11:59:59.5Z", noon), (" 2024-07-02", None), ("03/04/2025", None)]
    bodies = [f'{{"startDate": "{text}"}}' for text, _ in cases]
    bodies += [' {"startDate": "2024-07-02", "STARTDATE": "b", "startDate": "c"}', '{"startDate": 7, "startDate": 7}', "{}"]
    found = {r.response_id - 1000: (r.start_text, r.start_date) for r in D.start_dates(responses(spark, bodies)).collect()}
    assert found == dict(enumerate([*cases, cases[0]]))


def test_catalogs(spark):
    runs = catalogs(
        spark, '[{"massGameID": 7}, null, {"massGameID": 0}, {}, {"massgameid": -1}, {"massGameID": 7, "x": 1, "x": 2}]',
        "[]", "null", '[{"massGameID": 7}, {"massGameID": "8"}]', '[{"massGameID": 7}', (500, "[]"), '[{"massGameID": 7}] junk',
        '[{"massGameID": 7, "massGameID": 7}]', '{"massGameID": 7}')
    assert sorted((r.fetch_id, r.pos, r.game_id) for r in C.valid_catalog_entries(runs).collect()) \
        == [(1, 0, 7), (1, 4, -1), (1, 5, 7)]
    assert {r.fetch_id: r.reject_reason for r in C.catalog_rejects(runs).collect()} \
        == {2: C.EMPTY_CATALOG, 3: C.EMPTY_CATALOG} | dict.fromkeys(range(4, 10), C.BAD_CATALOG)


def test_listing_changes_over_ranges_of_runs(spark):
    listed = [{k, k + 1, 100} for k in range(1, 21)]
    runs = catalogs(spark, *(json.dumps([{"massGameID": g} for g in sorted(ids)]) for ids in listed))
    changes = C.listing_changes(runs)
    found = {}
    for r in changes.collect():
        found.setdefault(r.fetch_id, set()).add((r.game_id, r.change))
    ids = [r.fetch_id for r in runs.orderBy("fetched_at").collect()]
    expected = {n: {(g, "added") for g in now - before} | {(g, "dropped") for g in before - now}
                for n, before, now in zip(ids, [set(), *listed], listed)}
    assert found == expected
    plan = changes._jdf.queryExecution().optimizedPlan().toString()
    windows = re.findall(r"lag\(fetch_id#.*?windowspecdefinition\((\w+)", plan)
    assert windows and set(windows) == {"_pid"}          # no window sorts all runs in one task


def test_identifiers_fold_alike_with_and_without_accents(spark):
    cases = {"Gold Rush  ": "gold rush", " Gold\t": " gold\t", "ÉCLAIR": "eclair", "Straße ": "strasse", "Æon": "æon",
             "": "", "é": "e", "Café\u2028": "cafe\u2028", None: None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    assert {r[0]: r[1] for r in df.select("s", fold_key(F.col("s"))).collect()} == cases


@pytest.mark.parametrize("job", [D.require_prize_tiers, D.first_printed_count, D.field_defaults, D.project_games])
def test_filters_do_not_repeat_the_decoding(spark, job):
    plan = job(responses(spark, ["{}"]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array<map<string,variant>>") <= 1 and plan.count("map_values(") <= 3


@pytest.mark.parametrize("job", [D.detail_scan, D.first_printed_count, D.project_games, D.flatten_prize_tiers])
def test_each_body_is_parsed_once_and_not_copied_for_each_key(spark, job):
    plan = job(responses(spark, ["{}"]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "variant" not in plan


def test_values_are_read_by_key_and_packed_by_field():
    read = B.reader({"odds": "", "cost": 0})
    assert read((("Cost", 5), ("x", 1), ("x", 2))) == (("", 5), (False, True), True)
    assert read((("odds", "a"), ("ODDS", "b"))) == (("b", 0), (True, False), False)
    assert read(()) == (("", 0), (False, False), True)
    assert B.lists([2, None, 0, 1], B.texts(["a", None, "\ud83d"])).to_pylist() == [["a", None], None, [], ["?"]]
    bound = D._bind(map(B.parsed, [detail(prizeTiers=[None, tier()]), "[]", detail(prizeTiers=[])]))
    assert [t and len(t) for t in bound.field("tiers").to_pylist()] == [2, None, []]


def test_catalog_runs_are_spread_before_they_are_decoded(spark):
    plan = C.valid_catalog_entries(catalogs(spark, "[]"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("try_variant_get") < plan.index("RepartitionByExpression [fetch_id")


def test_bound_values_keep_their_types(spark):
    bodies = [detail(prizeTiers=[tier(), None, tier(type=None)]),
              detail(prizeTiers=[tier(prizeAmount=True)]), detail(prizeTiers=[tier(prizeAmount=2 ** 31)]), detail(prizeTiers=[[]]),
              detail(gameName="\ud83d half a pair"), detail(amountPrinted=5.0)]
    found = {r.response_id - 1000: r for r in D.detail_scan(responses(spark, bodies)).collect()}
    assert [found[k].ok for k in range(6)] == [True, False, False, False, True, False]
    assert found[0].tiers[1] is None and found[0].tiers[2].type_of_win is None
    assert found[4].game_name == "? half a pair"
