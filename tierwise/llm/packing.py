"""Best-fit packing of documents into training sequences of a fixed number of tokens.

Only the number of pieces of each length matters for a good packing, and there are at most as many
lengths as tokens in a sequence. The plan is made from that small histogram: pieces above a third of
the capacity are matched greedily, at most two to a sequence; shorter ones, longest first, go where
they leave the least room. Each piece then finds its place from its rank among pieces of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwise.llm.tokens import encoder
from tierwise.session import stored

_PIECE = ("doc_id long, piece int, start long, length long, ids binary, "
          "part int, nth long")


def encode_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, separator: int = 0) -> DataFrame:
    """Token ids of every document, cut into pieces that fit a sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A document is its ids and then
    ``separator``; a null or empty text is the separator alone. A document longer than ``capacity`` is
    cut so that only its first piece is shorter. Rows with equal or null ids are separate documents.
    ``ids`` holds little-endian unsigned 32-bit ids. ``part`` and ``nth`` number the pieces of each
    length. The result is written to the shared folder.
    """
    end = np.array([separator], "<u4")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).ids
        part = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows: list[tuple] = []
                some = batch.slice(at, 500)
                for doc_id, text in zip(some.column(0).to_pylist(), some.column(1).to_pylist()):
                    ids = np.concatenate([encode(text), end])
                    first = (len(ids) - 1) % capacity + 1
                    bounds = [0, *range(first, len(ids) + 1, capacity)]
                    for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
                        rows.append((doc_id, k, a, b - a, ids[a:b].tobytes(), part, int(seen[b - a])))
                        seen[b - a] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(),
                                                                  pa.binary(), pa.int32(), pa.int64()))],
                    names=["doc_id", "piece", "start", "length", "ids", "part", "nth"])

    return stored(docs.select("doc_id", "text").mapInArrow(cut, _PIECE), "pieces")


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go, from the number of pieces of each length.

    Returns (length, first rank, pieces per sequence, first sequence, offset): pieces of that length
    from that rank on fill consecutive sequences, so many to each, from that offset on.
    """
    left = {n: c for n, c in counts.items() if c}
    rank = dict.fromkeys(left, 0)
    plan: list[tuple[int, int, int, int, int]] = []
    rooms: list[int] = []                            # distinct free rooms, ascending
    open_: dict[int, list[tuple[int, int]]] = {}     # room: (first sequence, number of sequences)
    made = 0

    def put(length: int, pieces: int, each: int, sequence: int, offset: int) -> None:
        plan.append((length, rank[length], each, sequence, offset))
        rank[length] += pieces
        left[length] -= pieces

    def keep(room: int, sequence: int, number: int) -> None:
        if room and number:
            if room not in open_:
                insort(rooms, room)
            open_.setdefault(room, []).append((sequence, number))

    large = sorted(n for n in left if 3 * n > capacity)
    for a in reversed(large):
        fits = bisect_left(large, capacity - a + 1) - 1
        while left[a]:
            while fits >= 0 and (not left[large[fits]] or large[fits] == a and left[a] == 1):
                fits -= 1
            b = large[fits] if fits >= 0 else 0
            number = left[a] if not b else left[a] // 2 if a == b else min(left[a], left[b])
            put(a, number, 1, made, 0)
            if b:
                put(b, number, 1, made, a)
            keep(capacity - a - b, made, number)
            made += number
    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[n]:
            k = bisect_left(rooms, n)
            if k == len(rooms):
                number = -(-left[n] // (capacity // n))
                keep(capacity, made, number)
                made += number
                continue
            room = rooms[k]
            first, number = open_[room].pop()
            if not open_[room]:
                del open_[room], rooms[k]
            each = min(room // n, left[n])
            full = min(number, left[n] // each)
            put(n, full * each, each, first, capacity - room)
            keep(room - each * n, first, full)
            keep(room, first + full, number - full)
    return plan


def place_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` there.

    ``pieces`` are rows of :func:`encode_pieces` with any of its columns, ``part``, ``nth`` and
    ``length`` among them. Sequences are filled without gaps from offset 0. No pieces give no rows.
    """
    tally = stored(pieces.groupBy("part", "length").agg(F.count("*").alias("number")), "piece-counts")
    counts = {r["length"]: r["n"] for r in tally.groupBy("length").agg(F.sum("number").alias("n")).collect()}
    plan = sorted(plan_sequences(counts, capacity))
    # A piece's length and rank in one number, so that one search finds its entry of the plan.
    starts = np.array([(n << 48) + r for n, r, *_ in plan], np.int64)
    entries = np.array(plan, np.int64).reshape(-1, 5)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    tally = tally.select("part", "length", F.coalesce(F.sum("number").over(before), F.lit(0)).alias("earlier"))
    ranked = pieces.join(tally, ["part", "length"]).withColumn("rank", F.col("nth") + F.col("earlier"))
    columns = [c for c in pieces.columns if c not in ("part", "nth")]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            entry = entries[np.searchsorted(starts, (length << 48) + rank, "right") - 1]
            turn = rank - entry[:, 1]
            found = [entry[:, 3] + turn // entry[:, 2], entry[:, 4] + turn % entry[:, 2] * length]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *map(pa.array, found)],
                                             names=[*columns, "sequence_id", "offset"])

    schema = pieces.select(columns).schema.add("sequence_id", "long").add("offset", "long")
    return ranked.select(*columns, "rank").mapInArrow(place, schema)
