"""Decode landed detail responses into typed games with nested prize tiers.

Each body is parsed once and every model field is bound from it in one pass
over Arrow batches; dates, print runs and accept rules are Spark expressions
over those fields. Decoding is a map-only stage, without a shuffle.
The decoded row carries everything later steps need (scalars, tiers, rich
text outcome, accept flags), and the large body can be dropped before any
join.

Decoding rules:

* Model keys bind in any letter case; unknown keys are ignored. A model key
  given twice (in any case) makes the document ``bad_json``.
* Integer fields must be JSON integers within 32 bits ("5", 5.5 and null are
  refused); string fields must be strings or null; ``startDate`` must be an
  ISO 8601 string.
* Absent values take defaults: integers 0, strings '', start date
  0001-01-01, ``amountPrinted`` and ``prizeTiers`` null. An explicit null
  string stays null.
* The game id is the detail's own id, never the requested one.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise import schemas
from tierwise.functions import binding as B
from tierwise.functions import jsonfields as J
from tierwise.functions.dates import default_start_date, parse_start_date
from tierwise.functions.extract import printed_tickets

# Canonical spelling of the model keys of a detail document, in document order.
MODEL_KEYS = ["massGameID", "gameName", "gameIdentifier", "startDate", "ticketCost",
              "odds", "amountPrinted", "prizeTiers"]
# Canonical spelling of a tier's keys; "type" is stored as type_of_win.
TIER_KEYS = ["massGameID", "tierNumber", "prizeAmount", "totalPrizes", "paidPrizes",
             "prizesRemaining", "prizeDescription", "type"]
TIER_INT_KEYS = {"tierNumber": "tier_number", "prizeAmount": "prize_amount",
                 "totalPrizes": "total_prizes", "paidPrizes": "paid_prizes",
                 "prizesRemaining": "prizes_remaining"}
TIER_STRING_KEYS = {"prizeDescription": "prize_description", "type": "type_of_win"}

# Rich-text sources, tried in this order by exact (case-sensitive) key.
RICH_TEXT_KEYS = ["prizeTierInfo", "secondChanceInfo"]

FETCH_FAILED = "fetch_failed"
BAD_JSON = "bad_json"
BAD_RICH_TEXT = "bad_rich_text"
NO_TIERS = "no_tiers"

DETAIL_SCAN_COLUMNS = ["response_id", "ok", "game_id", "game_name", "game_identifier",
                       "start_date", "ticket_cost", "odds", "amount_printed", "tiers"]


def is_success(status: Column) -> Column:
    return status.between(200, 299)


def successful_responses(detail_responses: DataFrame) -> DataFrame:
    """2xx responses, each distinct response once (repeated rows are exact copies)."""
    return detail_responses.filter(is_success(F.col("status"))) \
        .dropDuplicates(["response_id"]) \
        .select("response_id", "fetch_id", "pos", "requested_id", "fetched_at", "status", "body")


_STRINGS = {"gamename": "game_name", "gameidentifier": "game_identifier", "odds": "odds"}
_TIER_NAMES = [*TIER_INT_KEYS.values(), *TIER_STRING_KEYS.values()]
_read_game = B.reader({k.lower(): "" if k.lower() in _STRINGS else 0 if k in ("massGameID", "ticketCost") else None for k in MODEL_KEYS})
_read_tier = B.reader({k.lower(): "" if k in TIER_STRING_KEYS else 0 for k in TIER_KEYS})
_NULL_TIER = (None,) * len(TIER_KEYS)

# What is bound from a body; ``ok`` leaves the start date to be checked.
_BOUND_TYPE = (f"struct<ok:boolean,game_id:int,game_name:string,game_identifier:string,odds:string,start_text:string,ticket_cost:int,"
               f"amount_printed:int,tiers:array<{schemas.TIER_STRUCT.simpleString()}>,"
               f"present:struct<{','.join(f'{k}:boolean' for k in MODEL_KEYS)}>,"
               f"rt_source:string,rt_nodes:array<struct<idx:int,value:string,malformed:boolean>>>")


def _tier_columns(tiers: list) -> list[tuple] | None:
    """The tiers' values by key, all null for a JSON null; None when a tier breaks a rule."""
    given = []
    for tier in tiers:
        if tier is not None:
            if not isinstance(tier, tuple):
                return None
            values, _, once = _read_tier(tier)
            if not once:
                return None
            given.append(values)
    columns = list(zip(*given))
    n = len(TIER_KEYS) - len(TIER_STRING_KEYS)
    if not (B.all_int32([*chain(*columns[:n])]) and B.all_texts([*chain(*columns[n:])])):
        return None
    if len(given) < len(tiers):
        left = iter(given)
        columns = list(zip(*(_NULL_TIER if tier is None else next(left) for tier in tiers)))
    return columns


def _rich_values(value: object) -> list | None:
    """The values of the nodes at ``text.content[0].content``, None where that path leads to no list."""
    for key in ("text", "content", 0, "content"):
        if key == 0:
            value = value[0] if isinstance(value, list) and value else None
        else:
            value = dict(value).get(key) if isinstance(value, tuple) else None
    if not isinstance(value, list):
        return None
    found = [dict(n).get("value", B.BAD) if isinstance(n, tuple) else B.BAD for n in value]
    return found if B.all_texts(found) else [v if v is None or isinstance(v, str) else B.BAD for v in found]


def _bind(documents: Iterable[object]) -> pa.Array:
    """The fields of ``_BOUND_TYPE`` from parsed bodies."""
    games, tier_counts, presents, node_counts = [], [], [], []
    tiers, null_tiers = [[] for _ in TIER_KEYS], []
    places, values = [], []
    for document in documents:
        is_object = isinstance(document, tuple)
        (game_id, name, identifier, start, cost, odds, printed, listed), present, once = _read_game(document if is_object else ())
        strings = (name, identifier, odds)
        ok = (is_object and once and B.all_int32((game_id, cost, 0 if printed is None else printed)) and B.all_texts(strings)
              and (listed is None or isinstance(listed, list)))
        columns = _tier_columns(listed) if ok and listed else []
        ok = ok and columns is not None
        exact = dict(document) if is_object else {}
        source = next((k for k in RICH_TEXT_KEYS if k in exact), None)
        start = start if isinstance(start, str) else None
        games.append((True, game_id, *strings, start, cost, printed, source) if ok
                     else (False, None, None, None, None, start, None, None, source))
        presents.append(present)
        tier_counts.append(len(listed) if ok and listed is not None else None)
        if ok and columns:
            if None in listed:
                null_tiers += [len(tiers[0]) + i for i, tier in enumerate(listed) if tier is None]
            for column, more in zip(tiers, columns):
                column += more
        nodes = _rich_values(exact[source]) if source else None
        node_counts.append(None if nodes is None else len(nodes))
        if nodes:
            places += range(len(nodes))
            values += nodes

    def struct(fields: dict[str, pa.Array], mask: pa.Array | None = None) -> pa.Array:
        return pa.StructArray.from_arrays(list(fields.values()), list(fields), mask=mask)

    ok, game_id, name, identifier, odds, start, cost, printed, source = map(list, zip(*games)) if games else [[]] * 9
    of_tiers = dict(zip(_TIER_NAMES, (B.texts(c) if k in TIER_STRING_KEYS else pa.array(c, pa.int32())
                                      for k, c in zip(TIER_KEYS, tiers) if k != "massGameID")))
    mask = None
    if null_tiers:
        at = set(null_tiers)
        mask = pa.array([i in at for i in range(len(tiers[0]))], pa.bool_())
    malformed = [v is B.BAD for v in values]
    return struct({
        "ok": pa.array(ok, pa.bool_()), "game_id": pa.array(game_id, pa.int32()), "game_name": B.texts(name),
        "game_identifier": B.texts(identifier), "odds": B.texts(odds), "start_text": B.texts(start),
        "ticket_cost": pa.array(cost, pa.int32()), "amount_printed": pa.array(printed, pa.int32()),
        "tiers": B.lists(tier_counts, struct(of_tiers, mask)),
        "present": struct({k: pa.array([p[i] for p in presents], pa.bool_()) for i, k in enumerate(MODEL_KEYS)}),
        "rt_source": pa.array(source, pa.string()),
        "rt_nodes": B.lists(node_counts, struct({
            "idx": pa.array(places, pa.int32()), "value": B.texts([None if v is B.BAD else v for v in values]),
            "malformed": pa.array(malformed, pa.bool_())}))})


def decode_details(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode every row of ``responses`` (which needs ``response_id`` and ``body``).

    Adds the detail_scan columns plus: ``present`` (model keys present, as a
    struct of booleans), ``start_text``, ``rt_source``, ``rt_path_ok``,
    ``rt_nodes``, ``rich_text_ok``, ``printed`` (print run after rich text),
    ``has_tiers`` and ``accepted``. ``keep`` lists input columns carried
    through besides ``response_id``; the body is dropped.
    """
    keep = [c for c in (keep if keep is not None else responses.columns)
            if c not in ("body", "response_id")]
    d = responses.select("response_id", *keep, B.bound(F.col("body"), _bind, _BOUND_TYPE).alias("_bound"))
    of = F.col("_bound")
    d = d.withColumn("_start", parse_start_date(of["start_text"]))
    undated = ~of["present"]["startDate"]
    d = d.withColumn("ok", of["ok"] & (undated | F.col("_start").isNotNull()))
    public = {
        "game_id": of["game_id"].cast("long"), **{name: of[name] for name in _STRINGS.values()},
        "start_date": F.when(undated, default_start_date()).otherwise(F.col("_start")),
        **{name: of[name] for name in ("ticket_cost", "amount_printed", "tiers")}}
    d = d.select("response_id", *keep, "ok", *[F.when(F.col("ok"), c).alias(name) for name, c in public.items()],
                 of["present"].alias("present"), of["start_text"].alias("start_text"), of["rt_source"].alias("rt_source"),
                 of["rt_nodes"].isNotNull().alias("rt_path_ok"), of["rt_nodes"].alias("rt_nodes"))

    hits = F.transform("rt_nodes", lambda n: F.struct(
        n["malformed"].alias("malformed"), F.when(~n["malformed"], printed_tickets(n["value"])).alias("hit")))
    d = d.withColumn("_hits", hits).withColumn(
        "_first", F.get(F.filter("_hits", lambda h: h["malformed"] | h["hit"].isNotNull()), 0))
    no_source, first = F.col("rt_source").isNull(), F.col("_first")
    rich_ok = no_source | (F.col("rt_path_ok") & ~F.coalesce(first["malformed"], F.lit(False)))
    printed = (F.when(no_source, F.col("amount_printed"))
               .when(F.col("rt_path_ok"), F.when(first.isNull(), F.col("amount_printed")).otherwise(first["hit"])))
    has_tiers = (F.col("tiers").isNotNull() & (F.size(F.col("tiers")) > 0)
                 & F.forall(F.col("tiers"), lambda t: t.isNotNull()))
    d = d.withColumns({"rich_text_ok": F.when(F.col("ok"), rich_ok), "printed": F.when(F.col("ok"), printed),
                       "has_tiers": F.when(F.col("ok"), has_tiers)}).drop("_hits", "_first")
    accepted = F.coalesce(F.col("ok") & F.col("rich_text_ok") & F.col("has_tiers"), F.lit(False))
    reason = (F.when(~F.col("ok"), F.lit(BAD_JSON))
              .when(~F.col("rich_text_ok"), F.lit(BAD_RICH_TEXT))
              .when(~F.col("has_tiers"), F.lit(NO_TIERS)))
    return d.withColumns({"ok": J.kept_apart(F.col("ok")), "accepted": J.kept_apart(accepted), "detail_reason": J.kept_apart(reason)})


def detail_scan(detail_responses: DataFrame) -> DataFrame:
    """Typed game and nested tiers per successful response, or ``ok = false``."""
    return decode_details(successful_responses(detail_responses), keep=[]) \
        .select(DETAIL_SCAN_COLUMNS)


def json_fields_any_case(detail_responses: DataFrame) -> DataFrame:
    """Model keys present at the top level of each successful JSON object body, and their JSON types.

    A key given twice, in the same or another case, has the type ``repeated``.
    """
    bodies = J.with_parsed(successful_responses(detail_responses).select("response_id", "body"), "_v") \
        .select("response_id", J.kept_apart(J.members(J.as_object(F.col("_v")))).alias("_members"))
    of = F.col("_members")
    found = F.array(*[F.struct(F.lit(k).alias("field"), J.json_type(J.member(of, k)).alias("json_type"),
                               J.repeats(of, [k]).alias("repeats")) for k in MODEL_KEYS])
    return bodies.filter(of.isNotNull()).select("response_id", F.inline(F.filter(found, lambda x: x["json_type"].isNotNull()))) \
        .select("response_id", "field", F.when(F.col("repeats"), "repeated").otherwise(F.col("json_type")).alias("json_type"))


def field_defaults(detail_responses: DataFrame) -> DataFrame:
    """Names of model keys absent from each decoded body (they took defaults)."""
    d = decode_details(successful_responses(detail_responses), keep=[]).filter(F.col("ok"))
    absent = F.array_compact(F.array(*[F.when(~F.col("present")[k], F.lit(k)) for k in MODEL_KEYS]))
    return d.select("response_id", F.array_sort(absent).alias("defaulted"))


def start_dates(detail_responses: DataFrame) -> DataFrame:
    """The start date text of each JSON object body and its parsed UTC wall-clock time."""
    bodies = J.with_parsed(successful_responses(detail_responses).select("response_id", "body"), "_v")
    # Variants sort their keys, so which of several comes first is read from the text.
    first = F.get(F.filter(F.json_object_keys("_text"), lambda k: F.lower(k) == "startdate"), 0)
    value = F.try_element_at(J.as_object(F.col("_v")), first)
    text = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    return bodies.select("response_id", text.alias("start_text")) \
        .filter(F.col("start_text").isNotNull()) \
        .select("response_id", "start_text", parse_start_date(F.col("start_text")).alias("start_date"))


def rich_text_nodes(detail_responses: DataFrame) -> DataFrame:
    """Nodes of the first rich-text block of each decoded detail."""
    d = decode_details(successful_responses(detail_responses), keep=[]).filter(F.col("ok"))
    return d.filter(F.col("rt_nodes").isNotNull()).select(
        "response_id", F.col("rt_source").alias("source"), F.inline("rt_nodes"))


def first_printed_count(detail_responses: DataFrame) -> DataFrame:
    """Print run after reading rich text, and whether the rich text was well formed."""
    d = decode_details(successful_responses(detail_responses), keep=[]).filter(F.col("ok"))
    return d.select("response_id", "rich_text_ok", F.col("printed").alias("amount_printed"))


def require_prize_tiers(detail_responses: DataFrame) -> DataFrame:
    """Decoded games whose tier list exists, is non-empty and holds no null."""
    d = decode_details(successful_responses(detail_responses), keep=[]).filter(
        F.col("ok") & F.col("has_tiers"))
    return d.select("response_id", "game_id", F.size("tiers").alias("tier_count"))


def accepted_details(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decoded details that pass JSON, rich-text and tier checks, print run settled."""
    d = decode_details(responses, keep=keep).filter(F.col("accepted"))
    return d.withColumn("amount_printed", F.col("printed"))


def project_games(detail_responses: DataFrame) -> DataFrame:
    """The seven stored game scalars of each accepted detail."""
    d = accepted_details(successful_responses(detail_responses), keep=[])
    return d.select("response_id", *schemas.GAME_SCALARS)


def flatten_tiers(accepted: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per tier of each accepted detail, under the parent's game id."""
    keep = keep or []
    return accepted.select("response_id", *keep, "game_id",
                           F.posexplode("tiers").alias("tier_pos", "t")) \
        .select("response_id", *keep, "tier_pos", "game_id",
                *[F.col("t")[c].alias(c) for c in schemas.TIER_FIELDS])


def flatten_prize_tiers(detail_responses: DataFrame) -> DataFrame:
    """Tiers of every accepted detail, one row each, with their array position."""
    return flatten_tiers(accepted_details(successful_responses(detail_responses), keep=[]))


def lookup_details(entries: DataFrame, detail_responses: DataFrame) -> DataFrame:
    """Match each valid catalog entry with the response landed for it.

    Responses are reduced to one row per (fetch_id, pos) and joined on that
    key, so both sides shuffle on the same fine-grained key and no game id
    (however hot) concentrates rows in one task.
    """
    resp = detail_responses.dropDuplicates(["fetch_id", "pos"]) \
        .select("fetch_id", "pos", "response_id", "status", "body")
    joined = entries.select("fetch_id", "pos", F.col("game_id").alias("requested_id")) \
        .join(resp, ["fetch_id", "pos"], "left")
    return joined.withColumn(
        "fetch_failed", F.col("response_id").isNull() | ~is_success(F.col("status")))
