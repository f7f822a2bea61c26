"""Cheapest repair of conversations whose turns are empty, repeated, cut off or out of turn.

A repaired conversation is empty or has an optional system turn, then user and assistant in alternation,
the assistant last. Each turn is kept, given another role or deleted, and empty turns may be inserted.
Of the cheapest repairs, the one whose edits read first in the alphabet is taken.

Every turn is a small table: for each state before it and after it (the kind of turn that stands last), the
cost of the cheapest edits and the rank of their letters. Tables of neighbours join into those of 2, 4, 8, ...
turns; the ranks decide between equal costs. Going back down through the joins gives each turn its edits.
Long conversations are cut into units of turns, whose tables are joined in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwise.llm.common import runs_of
from tierwise.session import stored

KEEP, RETAG, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, RETAG: 1, DELETE: 2, INSERT: 5}
#: What a truncated turn costs unless it is deleted.
TRUNCATED = 5

#: The last turn so far: none, system, user or assistant; and what may follow it.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
_INITIALS = "sua"                                        # any other is number 3
_DELETED, _END = 8, 9                                    # kinds of turns; below: 2 * initial + truncated
_NEVER = 1 << 40
_UNIT_BITS = 17


@cache
def _steps() -> tuple[np.ndarray, np.ndarray, dict[tuple[int, int, int], tuple[str, str]]]:
    """Cost and rank for each kind of turn, state before and state after, and the edits with the roles they give.

    In the roles, ``=`` stands for the turn's own and ``-`` for a deleted turn.
    """
    cost = np.full((10, 4, 4), _NEVER)
    rank = np.zeros((10, 4, 4), np.int64)
    edits = {}
    for kind in range(10):
        for before in range(4):
            best: dict[int, tuple[int, str, str]] = {}

            def offer(state: int, price: int, letters: str, roles: str) -> None:
                best[state] = min(best.get(state, (_NEVER, "", "")), (price, letters, roles))

            state, price, letters, roles = before, 0, "", ""
            for _ in range(3):                           # more insertions in a row lead nowhere new
                if kind == _END:
                    if state in (0, 3):
                        offer(0, price, letters, roles)
                else:
                    offer(state, price + COSTS[DELETE], letters + DELETE, roles + "-")
                    extra = TRUNCATED * (kind % 2)
                    own = _NEXT.get((state, "sua?"[kind // 2])) if kind < _DELETED else None
                    if own is not None:
                        offer(own, price + COSTS[KEEP] + extra, letters + KEEP, roles + "=")
                role = "a" if state == 2 else "u"
                state_after = _NEXT[state, role]
                if kind < _DELETED:
                    offer(state_after, price + COSTS[RETAG] + extra, letters + RETAG, roles + role)
                state, price, letters, roles = state_after, price + COSTS[INSERT], letters + INSERT, roles + role
            order = sorted(best, key=lambda s: best[s][1])
            for after, (total, text, made) in best.items():
                cost[kind, before, after], rank[kind, before, after] = total, order.index(after)
                edits[kind, before, after] = text, made
    return cost, rank, edits


Tables = tuple[np.ndarray, np.ndarray]                   # costs and ranks, each turns x before x after


def _joined(left: Tables, right: Tables) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tables of two neighbours as one, and the state between them for each pair of outer states.

    Edits that lead to different states differ before either ends, so the ranks of the left part decide,
    and those of the right part only where the left parts are the same.
    """
    total = left[0][:, :, :, None] + right[0][:, None, :, :]
    via = np.argmin(total * 4 + left[1][:, :, :, None], axis=2)
    cost = np.minimum(np.take_along_axis(total, via[:, :, None, :], 2)[:, :, 0, :], _NEVER)
    order = (4 * np.take_along_axis(left[1], via, 2)
             + right[1][np.arange(len(via))[:, None, None], via, np.arange(4)])
    return cost, (order[:, :, None, :] < order[:, :, :, None]).sum(3), via


class Ladder:
    """Tables of whole pieces of neighbouring turns, by doubling the number of turns in each table."""

    def __init__(self, tables: Tables, sizes: np.ndarray) -> None:
        piece = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(piece)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.levels = []
        while len(piece) > len(sizes):
            left = np.flatnonzero(place % 2 == 0)
            paired = np.append(piece[1:] == piece[:-1], False)[left]
            pairs = left[paired]
            cost, rank, via = _joined(*(tuple(t[at] for t in tables) for at in (pairs, pairs + 1)))
            tables = tuple(t[left] for t in tables)
            tables[0][paired], tables[1][paired] = cost, rank
            self.levels.append((left, paired, via))
            piece, place = piece[left], place[left] // 2
        self.tables = tables

    def states(self, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states before and after each turn, from those before and after each piece."""
        for left, paired, via in reversed(self.levels):
            middle = via[np.arange(len(via)), before[paired], after[paired]]
            outer = before, after
            before = np.empty(len(left) + len(via), np.int64)
            after = before.copy()
            before[left], after[left] = outer
            right = left[paired] + 1
            before[right], after[right] = middle, outer[1][paired]
            after[left[paired]] = middle
        return before, after


def _pieces(unit: pa.Table) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Conversations of a unit of turns, in order, with their first turns; the kinds of all steps; which end one.

    The last conversation has no end if it goes on in the next unit.
    """
    names = unit["conv"].combine_chunks().dictionary_encode()
    code = names.indices.to_numpy()
    first = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
    ends = np.append(first[1:], len(code))
    if unit["goes_on"][0].as_py():
        ends = ends[:-1]
    kinds = np.insert(unit["kind"].to_numpy(), ends, _END)
    return names.dictionary.take(pa.array(code[first])).to_pylist(), first, kinds, ends


def _sizes(first: np.ndarray, ends: np.ndarray, turns: int) -> np.ndarray:
    sizes = np.diff(np.append(first, turns))
    sizes[:len(ends)] += 1
    return sizes


def _tables_of_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tables of conversations that begin before their unit or go on after it: its first and its last."""
    cost, rank, _ = _steps()
    for unit in runs_of(batches, "unit"):
        names, first, kinds, ends = _pieces(unit)
        ladder = Ladder((cost[kinds], rank[kinds]), _sizes(first, ends, len(unit)))
        some = sorted({k for k, is_open in ((0, unit["began"]), (len(first) - 1, unit["goes_on"])) if is_open[0].as_py()})
        yield pa.RecordBatch.from_arrays(
            [pa.array([names[k] for k in some]), pa.array([unit["unit"][0].as_py()] * len(some), pa.int64()),
             *(pa.array([t[k].ravel().tolist() for k in some], pa.list_(pa.int64())) for t in ladder.tables)],
            names=["conv", "unit", "cost", "rank"])


def _states_of_open(pieces: pd.DataFrame) -> pd.DataFrame:
    """The states before and after each unit's part of one conversation."""
    pieces = pieces.sort_values("unit")
    tables = tuple(np.array(pieces[c].tolist(), np.int64).reshape(-1, 4, 4) for c in ("cost", "rank"))
    before, after = Ladder(tables, np.array([len(pieces)])).states(np.zeros(1, np.int64), np.zeros(1, np.int64))
    return pd.DataFrame({"conv": pieces["conv"], "unit": pieces["unit"], "before": before, "after": after})


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each turn; insertions after the last turn belong to it."""
    cost, rank, edits = _steps()
    for unit in runs_of(batches, "unit"):
        names, first, kinds, ends = _pieces(unit)
        sizes = _sizes(first, ends, len(unit))
        before, after = np.zeros((2, len(first)), np.int64)
        for part in unit["open"][0].as_py() or ():
            for k in {0, len(first) - 1}:
                if names[k] == part["conv"]:
                    before[k], after[k] = part["before"], part["after"]
        steps = zip(kinds.tolist(), *(s.tolist() for s in Ladder((cost[kinds], rank[kinds]), sizes).states(before, after)))
        letters, roles = [], []
        for step in steps:
            text, made = edits[step]
            if step[0] == _END:
                letters[-1] += text
                roles[-1] += made
            else:
                letters.append(text)
                roles.append(made)
        yield pa.RecordBatch.from_arrays([unit["at"].combine_chunks(), pa.array(letters), pa.array(roles)],
                                         names=["at", "edits", "roles"])


def plan_repair(turns: DataFrame, unit_bits: int = _UNIT_BITS) -> DataFrame:
    """The fault and the edits of each turn of ``turns`` (``conv``, ``turn``, ``role``, ``text``), without texts.

    ``conv`` is a string. Returns the turn's key (``conv``, ``turn``, ``role``, ``head``, ``digest``), its
    place ``at`` in the order of all turns, ``fault`` and ``edits`` with the ``roles`` they give.
    """
    mark = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    narrow = turns.select("conv", "turn", "role", F.substring("text", 1, 32).alias("head"),
                          F.unhex(F.sha2("text", 256)).alias("digest"), mark.alias("mark"),
                          F.monotonically_increasing_id().alias("_tie"))
    order = ["conv", "turn", "role", "head", "digest", "_tie"]
    # The place is the partition's number and the row's place in it, so it is fixed by writing it.
    rows = stored(narrow.repartitionByRange(*order).sortWithinPartitions(*order).drop("_tie")
                  .withColumn("at", F.monotonically_increasing_id()), "turns")
    rows = rows.withColumn("unit", F.shiftright("at", unit_bits))
    firsts = rows.groupBy("conv", "role", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("is_first"))
    fault = (F.when(F.col("mark") == "", "blank").when(F.col("is_first").isNull(), "duplicate")
             .when(~F.col("mark").isin(".", "!", "?"), "truncated"))
    initial = F.instr(F.lit(_INITIALS), F.substring("role", 1, 1))
    initial = F.when((F.col("role") == "") | (initial == 0), len(_INITIALS)).otherwise(initial - 1)
    kind = F.when(F.col("fault").isin("blank", "duplicate"), _DELETED).otherwise(
        2 * initial + F.coalesce((F.col("fault") == "truncated").cast("int"), F.lit(0)))
    faults = stored(rows.join(firsts, "at", "left").withColumn("fault", fault)
                    .select("at", "unit", "conv", "role", "fault").select("*", kind.cast("int").alias("kind"))
                    .drop("role"), "turn-faults")

    # One row for each unit: few, so that one task can put them in order.
    edges = faults.groupBy("unit").agg(F.min("conv").alias("first"), F.max("conv").alias("last"))
    in_order = Window.orderBy("unit")
    edges = stored(edges.select("unit", F.coalesce(F.lag("last").over(in_order) == F.col("first"), F.lit(False)).alias("began"),
                                F.coalesce(F.lead("first").over(in_order) == F.col("last"), F.lit(False)).alias("goes_on")),
                   "unit-edges")
    by_unit = lambda df: df.repartition("unit").sortWithinPartitions("unit", "at")
    parts = by_unit(faults.join(edges.where("began or goes_on"), "unit")).mapInArrow(
        _tables_of_open, "conv string, unit long, cost array<long>, rank array<long>")
    states = (parts.groupBy("conv").applyInPandas(_states_of_open, "conv string, unit long, before long, after long")
              .groupBy("unit").agg(F.collect_list(F.struct("conv", "before", "after")).alias("open")))
    edits = by_unit(faults.join(edges, "unit").join(states, "unit", "left")).mapInArrow(
        _edits, "at long, edits string, roles string")
    return (rows.select("conv", "turn", "role", "head", "digest", "at").join(edits, "at")
            .join(faults.select("at", "fault"), "at"))


_REPAIRED = ("conv string, turn long, role string, fault string, edits string, "
             "repaired array<struct<role: string, text: string>>")


def _with_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    text = None
    for batch in batches:
        out = []
        for conv, turn, role, body, fault, edits, roles in zip(
                *(batch[c].to_pylist() for c in ("conv", "turn", "role", "text", "fault", "edits", "roles"))):
            if edits is None:
                text = body
                continue
            made = [({"=": role, "u": "user", "a": "assistant"}[r], "" if e == INSERT else text)
                    for e, r in zip(edits, roles) if e != DELETE]
            out.append((conv, turn, role, fault, edits, [{"role": r, "text": t} for r, t in made]))
        if out:
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("conv", "turn", "role", "fault", "edits", "repaired"), row)) for row in out],
                pa.schema([("conv", pa.string()), ("turn", pa.int64()), ("role", pa.string()), ("fault", pa.string()),
                           ("edits", pa.string()),
                           ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]))


def repair_conversations(turns: DataFrame, unit_bits: int = _UNIT_BITS) -> DataFrame:
    """Each turn of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) and the turns that it becomes.

    Turns are taken by ``turn``, nulls first, then role and text. A null role or text counts as one space;
    turns without a ``conv_id`` form one conversation. A turn is ``blank`` without any character but white
    space, ``duplicate`` if an earlier one has its role and text, ``truncated`` if its last such character
    isn't one of ``.!?``; the first of these is its ``fault``. Blank and duplicate turns always go.

    Returns ``conv`` (the id as text, null for none), ``turn``, ``role``, ``fault``, ``edits`` (K kept, R given
    another role, D deleted, I inserted) and ``repaired``. A conversation's rows lie in one partition, in order.
    Other columns are ignored, and an empty table gives an empty one.
    """
    # A sign before each id keeps those that are missing apart.
    named = F.coalesce(F.concat(F.lit("#"), F.col("conv_id").cast("string")), F.lit(""))
    turns = turns.select(named.alias("conv"), F.col("turn").cast("long").alias("turn"),
                         *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    plan = plan_repair(turns, unit_bits)
    key = ["conv", "turn", "role", "head", "digest"]
    texts = turns.select("conv", "turn", "role", F.substring("text", 1, 32).alias("head"),
                         F.unhex(F.sha2("text", 256)).alias("digest"), "text")
    # Each text comes just before the edits of the turns that have it.
    both = texts.unionByName(plan, allowMissingColumns=True).repartition("conv").sortWithinPartitions(*key, "at")
    return both.mapInArrow(_with_texts, _REPAIRED).withColumn(
        "conv", F.when(F.col("conv") != "", F.substring("conv", 2, 1 << 30)))


_DIGEST = ("conv string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in _DIGEST.split(", ")]
    out: list[dict] = []
    conv, now = None, None

    def finish() -> None:
        if now is not None:
            low, high, turns = now.pop("turns")
            now["gaps"] = high - low + 1 - turns if turns else 0
            now["audit"] = "".join(now["audit"])
            now["repaired_sha256"] = now["repaired_sha256"].hexdigest()
            now.pop("last"), now.pop("begun")
            out.append(now)

    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("conv", "turn", "role", "fault", "edits", "repaired"))):
            name, turn, role, fault, edits, repaired = row
            if now is None or name != conv:
                finish()
                conv = name
                now = dict.fromkeys(names, 0) | {"conv": conv, "audit": [], "repaired_sha256": hashlib.sha256(),
                                                 "turns": (0, 0, 0), "last": None, "begun": False}
            if turn is not None:
                low, high, turns = now["turns"]
                if not turns:
                    now["turns"] = turn, turn, 1
                elif turn != high:
                    now["turns"] = low, turn, turns + 1
            if fault:
                now[fault] += 1
            if now["last"] is not None:
                now["illegal"] += now["last"] + role[:1] not in ("su", "ua", "au")
            now["last"] = role[:1]
            now["audit"].append(edits)
            now["cost"] += sum(COSTS[e] for e in edits) + TRUNCATED * (fault == "truncated" and DELETE not in edits)
            for turn_made in repaired:
                line = f"{turn_made['role']}:{turn_made['text']}"
                now["repaired_sha256"].update(("\n" + line if now["begun"] else line).encode())
                now["begun"] = True
        if len(out) > 1000:
            yield pa.RecordBatch.from_pylist(out, schema=_digest_schema())
            out.clear()
    finish()
    if out:
        yield pa.RecordBatch.from_pylist(out, schema=_digest_schema())


def _digest_schema() -> pa.Schema:
    types = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in map(str.split, _DIGEST.split(", "))])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """For each conversation: numbers of missing turns and faults, cost, all edits and a hash of the repaired text.

    Takes the rows of :func:`repair_conversations` as they lie. The hash needs a conversation's text from its
    beginning to its end, so one task reads it, row by row.
    """
    return repaired.mapInArrow(_digests, _DIGEST)
