"""Connected components of large graphs, by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.session import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours of each node on the least of them: the larger ones, or the smaller ones and itself."""
    sides = edges.select("a", "b")
    if larger:
        sides = sides.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = sides.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = sides.join(least, "a")
    if larger:
        hung = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        hung = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return hung.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The least node, as ``root``, that each ``node`` of undirected edges ``a``, ``b`` can reach.

    Alternates two kinds of star until nothing changes; the number of rounds grows with the logarithm
    of a component's size. No edges give no rows.
    """
    state = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "edges")
    before = state(edges)
    while before[0]:
        edges = stored(_star(_star(edges, larger=True), larger=False), "edges")
        now = state(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
