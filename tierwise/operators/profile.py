"""The shape of landed detail bodies: which keys and types occur, how often, and since when."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.sources.details import successful_responses

INVALID = "invalid"


class _Pairs(list):
    """An object's members in their order, repeated keys included."""


def _not_json(name: str) -> None:
    raise ValueError(name)


# Numbers become the name of their type, so that no size of number matters; strings are wrapped to tell them apart.
_decoder = json.JSONDecoder(object_pairs_hook=_Pairs, parse_int=lambda _: ("integer",), parse_float=lambda _: ("number",),
                            parse_constant=_not_json)


def shape(body: str | None) -> set[tuple[str, str]]:
    """Every path in a JSON text with the types found there; one ``invalid`` for anything else.

    Bodies nested more deeply than Python's parser follows count as invalid too.
    """
    try:
        text = (body or "").strip(" \t\r\n")
        value, end = _decoder.raw_decode(text)
        if end != len(text):
            return {("", INVALID)}
    except (ValueError, RecursionError):
        return {("", INVALID)}
    found = set()
    todo = [("", value)]
    while todo:
        path, value = todo.pop()
        if isinstance(value, _Pairs):
            kind = "object"
            todo += [(f"{path}.{key}", v) for key, v in value]
        elif isinstance(value, list):
            kind = "array"
            todo += [(f"{path}[]", v) for v in value]
        elif isinstance(value, tuple):
            kind = value[0]
        else:
            kind = "null" if value is None else "boolean" if isinstance(value, bool) else "string"
        found.add((path, kind))
    return found


def _count_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch, the number of bodies with each path and type, and their first and last time."""
    for batch in batches:
        seen: dict[tuple[str, str], list[int]] = {}
        for body, at in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for key in shape(body):
                row = seen.setdefault(key, [0, at, at])
                row[:] = row[0] + 1, min(row[1], at), max(row[2], at)
        # A key may hold half of a surrogate pair, which UTF-8 can't.
        texts = [[k[i].encode("utf-8", "replace").decode() for k in seen] for i in (0, 1)]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(t, pa.string()) for t in texts), *(pa.array([c[k] for c in seen.values()], pa.int64()) for k in range(3))],
            names=["path", "json_type", "n", "first", "last"])


def profile_detail_schema(detail_responses: DataFrame) -> DataFrame:
    """One row for each path and JSON type in the bodies of successful responses.

    ``path`` is empty for the whole body; a key adds ``.key`` as spelt and an array element ``[]``. Each
    response counts once for a path and type. A renamed key shows as one path that ends and one that begins.
    """
    bodies = successful_responses(detail_responses).select("body", F.unix_micros("fetched_at").alias("at"))
    counted = bodies.mapInArrow(_count_shapes, "path string, json_type string, n long, first long, last long")
    return counted.groupBy("path", "json_type").agg(
        F.sum("n").alias("response_count"), F.timestamp_micros(F.min("first")).alias("first_seen_at"),
        F.timestamp_micros(F.max("last")).alias("last_seen_at"))
