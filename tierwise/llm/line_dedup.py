"""Deletion of repeated runs of lines, found by winnowing.

A run counts when it has enough lines or enough words, so windows of one line up to the least number of
lines are compared, the shorter ones only where they have the words. Of every window, the line with the
least hash is its fingerprint. Equal windows have equal fingerprints, so no repeated run can hide. Only
windows around a fingerprint that occurs at several places are compared as a whole; those seen before
grow, line by line in both directions, into the runs that are deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.llm.common import WORD
from tierwise.session import stored


#: Joins windows that overlap or touch, in order, into runs of lines: first and last, from 0.
_RUNS = """
aggregate(array_sort(collect_set(struct(first, last))), cast(array() as array<struct<first: int, last: int>>),
  (runs, w) -> IF(size(runs) > 0 AND w.first <= element_at(runs, -1).last + 1,
     concat(slice(runs, 1, size(runs) - 1),
            array(named_struct('first', element_at(runs, -1).first, 'last', greatest(element_at(runs, -1).last, w.last)))),
     concat(runs, array(w))))
"""


def drop_repeated_lines(docs: DataFrame, window: int = 3, words: int = 50) -> DataFrame:
    """Delete runs of lines that occur earlier, in a smaller ``doc_id`` or further up.

    A run counts when it has at least ``window`` lines or at least ``words`` words. A document of fewer
    lines and words is deleted when an earlier one is equal to it.

    Returns ``doc_id``, ``n_lines``, the deleted ``runs`` (first and last line, from 0) and the remaining
    ``text``. Lines end at line feeds and are equal when all their characters are. What counts as seen
    before is judged on the input. A null text is empty; null ids come first; rows equal in id and text
    are treated alike. Other columns are ignored, and an empty table gives an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("code"))
    split = F.split("text", "\n", -1)
    lines = F.transform(split, lambda line: F.xxhash64(line))
    counts = F.transform(split, lambda line: F.regexp_count(line, F.lit(WORD)))
    n_words = lambda n: F.aggregate(F.slice("counts", F.col("i") + 1, n), F.lit(0), lambda a, b: a + b)
    sizes = F.filter(F.sequence(F.lit(1), F.least(F.lit(window), F.size("lines") - F.col("i"))),
                     lambda n: (n == window) | (n == F.size("lines")) | (n_words(n) >= words))
    part = F.slice("lines", F.col("i") + 1, F.col("n"))
    windows = stored(
        docs.where("text != ''").select("doc_id", "code", lines.alias("lines"), counts.alias("counts"))
        .withColumn("i", F.explode(F.sequence(F.lit(0), F.size("lines") - 1)))
        .withColumn("n", F.explode(sizes))
        .select("doc_id", "code", F.col("i").alias("first"), (F.col("i") + F.col("n") - 1).alias("last"),
                F.array_min(part).alias("mark"),
                (F.col("i") + F.array_position(part, F.array_min(part)) - 1).cast("int").alias("mark_at"),
                F.xxhash64(part).alias("content")), "line-windows")
    marks = windows.select("mark", "doc_id", "code", "mark_at").distinct()
    shared = marks.groupBy("mark").agg(F.count("*").alias("places")).where("places > 1").select("mark")
    around = windows.join(shared, "mark")
    place = F.struct("doc_id", "code", F.col("first").alias("at"))
    earliest = (around.groupBy("mark", "content").agg(F.min(place).alias("earliest"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    seen = around.join(earliest, ["mark", "content"]).where(place > F.col("earliest"))
    runs = (seen.groupBy("doc_id", "code").agg(F.expr(_RUNS).alias("runs"))
            .select(F.col("doc_id").alias("id"), F.col("code").alias("c"), "runs"))
    found = docs.join(runs, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("code") == F.col("c")), "left")
    found = found.withColumn("runs", F.coalesce("runs", F.expr("cast(array() as array<struct<first: int, last: int>>)")))
    kept = F.filter(F.split("text", "\n", -1),
                    lambda line, i: ~F.exists("runs", lambda r: (i >= r["first"]) & (i <= r["last"])))
    return found.select("doc_id", F.size(F.split("text", "\n", -1)).alias("n_lines"), "runs",
                        F.when(F.size("runs") > 0, F.array_join(kept, "\n")).otherwise(F.col("text")).alias("text"))
