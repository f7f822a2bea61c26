"""Sharding by histogram sort: splitters are refined by exact counts, then rows move once.

Documents are ordered by a key made of a hash of their text and, below it, a hash of their id, so that
equal texts lie side by side. Each round counts the exact bytes below candidate keys in the intervals
that still hold a splitter, and narrows these, until every shard's size is within the tolerance or only one
text's copies are left, which are split if they would fill over half a shard.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwise.session import stored


#: Bits of the key counted in each round; the first 40 belong to the text, the others to the id.
_DIGITS = (12, 10, 10, 8, 11, 11)
_ID_BITS = 22


def _splitters(keys: DataFrame, total: int, shards: int, tolerance: float) -> list[int]:
    """Keys at which the shards after the first begin."""
    near = tolerance * total / shards
    found: dict[int, int] = {}
    inside = {j: (0, 0) for j in range(1, shards)}          # splitter: interval's number, bytes below it
    shift = sum(_DIGITS)
    for digits in _DIGITS:
        if not inside:
            break
        probed = keys.where(F.shiftright("key", shift).isin(sorted({p for p, _ in inside.values()})))
        shift -= digits
        counts = (probed.groupBy(F.shiftright("key", shift).alias("part")).agg(F.sum("size").alias("bytes"))
                  .orderBy("part").collect())               # at most 2 ** digits rows for each splitter
        for j, (parent, below) in list(inside.items()):
            target = total * j / shards
            at, part = below, parent << digits
            for part, size in ((r["part"], r["bytes"]) for r in counts if r["part"] >> digits == parent):
                if at + size >= target:
                    break
                at += size
            else:
                size = 0
            low, high = target - at, at + size - target
            whole_group = shift == _ID_BITS and size <= total / shards / 2
            if min(low, high) <= near or whole_group or shift == 0:
                found[j] = (part if low <= high else part + 1) << shift
                del inside[j]
            else:
                inside[j] = (part, at)
    return [found[j] for j in range(1, shards)]


def shard_by_bytes(docs: DataFrame, shards: int = 40, tolerance: float = 0.005, row_bytes: int = 16,
                   lane_bytes: int = 256 << 20) -> DataFrame:
    """Deal documents into shards of nearly equal size; adds ``size``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes (none for a null) plus ``row_bytes``. ``slot`` numbers the rows of
    a shard from 0 without gaps. Equal texts stay together unless they make up over half a
    shard. Ids may be null or repeat. Input columns named like an added one are replaced; an
    empty table gives an empty one. Shards larger than ``lane_bytes`` are sorted in several lanes.
    """
    key = (F.shiftleft(F.shiftrightunsigned(F.xxhash64("text"), 24), 22)
           + F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(1)), 42))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + F.lit(row_bytes)
    keys = stored(docs.select(key.alias("key"), size.alias("size")), "shard-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    splitters = _splitters(keys, total, shards, tolerance) if total else []
    lanes = max(1, math.ceil(total / shards / lane_bytes))

    shard = F.lit(0)
    for begin in splitters:
        shard = shard + (F.col("__key") >= F.lit(begin)).cast("int")
    lane = F.pmod(F.xxhash64("__key"), F.lit(lanes)).cast("int")
    before = Window.partitionBy("shard").orderBy("__lane").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (keys.withColumnRenamed("key", "__key").groupBy(shard.alias("shard"), lane.alias("__lane"))
               .agg(F.count("*").alias("n"))
               .select("shard", "__lane", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__earlier")))
    turn = F.row_number().over(Window.partitionBy("shard", "__lane").orderBy("__key"))
    return (docs.drop("size", "shard", "slot").withColumns({"__key": key, "size": size})
            .withColumn("shard", shard).withColumn("__lane", lane).withColumn("slot", turn)
            .join(F.broadcast(earlier), ["shard", "__lane"])   # one row for each lane of lane_bytes
            .withColumn("slot", F.col("slot") + F.col("__earlier") - 1).drop("__key", "__lane", "__earlier"))
