"""Exact deduplication by Grace hashing: records go to buckets until each fits a table in memory.

Copies are first collapsed where they are read, so that a text with very many copies sends a few rows
to its bucket, not one for each copy. Buckets are sized by their distinct texts. One that would not
fit is partitioned again with another hash. Within a bucket, a hash table (a ``dict``, which probes by
open addressing and compares whole keys) finds equal texts by their complete content.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tierwise.session import stored



def _collapse(df: DataFrame, window_bytes: float) -> DataFrame:
    """One row for each distinct text of a partition, or of a window of it of so many bytes."""
    names = df.columns
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in df.schema])
    arrow = to_arrow_schema(schema)
    text, doc, copies = (names.index(c) for c in ("text", "doc_id", "group_size"))

    def rows(table: dict[str, list]) -> Iterator[pa.RecordBatch]:
        kept = list(table.values())
        for at in range(0, len(kept), 1000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*kept[at:at + 1000]), arrow.types)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[str, list] = {}
        held = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                content = row[text] or ""
                best = table.get(content)
                if best is None:
                    table[content] = list(row)
                    held += len(content)
                else:
                    total = best[copies] + row[copies]
                    if best[doc] is None or row[doc] is not None and row[doc] > best[doc]:
                        table[content] = best = list(row)
                    best[copies] = total
            if held > window_bytes:
                yield from rows(table)
                table, held = {}, 0
        yield from rows(table)

    return df.mapInArrow(run, schema)


def distinct_texts(docs: DataFrame, bucket_bytes: int = 48 << 20) -> DataFrame:
    """Keep one row of each group of equal texts, with the group's size as ``group_size``.

    Texts are equal when they are identical without any change; a null text equals an empty one. The
    row with the largest ``doc_id`` stays, with all of its columns; null ids lose to any other, and of
    rows that tie, any one stays. A column ``group_size`` of the input is replaced. An empty table
    gives an empty one.
    """
    docs = docs.withColumn("group_size", F.lit(1).cast("long"))
    content = F.coalesce("text", F.lit(""))
    sizes = stored(docs.select(F.xxhash64(content).alias("code"), F.octet_length(content).alias("bytes"))
                   .groupBy("code").agg(F.max("bytes").cast("long").alias("bytes")), "text-sizes")
    collapsed = _collapse(docs, bucket_bytes / 2).withColumn("__code", F.xxhash64(content))
    done = None
    depth = 0
    while True:
        total = sizes.agg(F.sum("bytes")).first()[0] or 0
        buckets = max(1, math.ceil(2 * total / bucket_bytes))
        number = lambda code: F.pmod(F.xxhash64(code, F.lit(depth)), F.lit(buckets)).cast("int")
        full = (sizes.groupBy(number("code").alias("__bucket")).agg(F.sum("bytes").alias("b"), F.count("*").alias("n"))
                .where((F.col("b") > bucket_bytes) & (F.col("n") > 1)).select("__bucket"))
        over = [r[0] for r in full.collect()]  # at most as many as there are buckets of this many bytes
        placed = collapsed.withColumn("__bucket", number("__code"))
        fits = placed.where(~F.col("__bucket").isin(over)) if over else placed
        solved = _collapse(fits.repartitionById(buckets, F.col("__bucket")).drop("__bucket", "__code"), math.inf)
        done = solved if done is None else done.unionByName(solved)
        if not over:
            return done
        collapsed = stored(placed.where(F.col("__bucket").isin(over)).drop("__bucket"), "spilled")
        sizes = sizes.where(number("code").isin(over))
        depth += 1


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row for each document with the ``keep_id`` and the ``group_size`` of its group of equal texts.

    Adds ``text_sha256``, the lower-case hex digest of the text in UTF-8, by which rows find their group.
    """
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    groups = distinct_texts(docs.select("doc_id", "text")).select(
        digest.alias("text_sha256"), F.col("doc_id").alias("keep_id"), "group_size")
    return docs.select("doc_id", digest.alias("text_sha256")).join(groups, "text_sha256")
