"""Exact top-k search by inner product, as products of matrix tiles.

Vectors are packed into tiles, queries too. Each pair of a query tile and a vector tile gives one matrix
product, of which only the best k of each query go on. Their lists are then merged in a tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.session import stored


#: Vectors in a tile, and lists merged at once in the tree.
TILE, FAN = 4096, 64


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack usable vectors by dimension: their ids, and their components times 1024, rounded down."""
    part = TaskContext.get().partitionId()
    number = 0
    ids: dict[int, list[int]] = {}
    rows: dict[int, list[np.ndarray]] = {}

    def tile(d: int) -> pa.RecordBatch:
        nonlocal number
        number += 1
        matrix = np.array(rows.pop(d)).reshape(-1, d)
        return pa.RecordBatch.from_arrays(
            [pa.array([x], t) for x, t in (((part << 33) + number, pa.int64()), (d, pa.int32()),
                                           (np.array(ids.pop(d), np.int64).tobytes(), pa.binary()),
                                           (matrix.tobytes(), pa.binary()))],
            names=["tile", "dim", "ids", "matrix"])

    for batch in batches:
        for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
            if vec_id is None or not vector.is_valid or vector.values.null_count:
                continue
            scaled = np.floor(vector.values.to_numpy(zero_copy_only=False).astype(np.float64) * 1024)
            if not np.isfinite(scaled).all():
                continue
            d = len(scaled)
            ids.setdefault(d, []).append(vec_id)
            rows.setdefault(d, []).append(scaled)
            if len(ids[d]) == TILE:
                yield tile(d)
    for d in list(rows):
        yield tile(d)


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products of two matrices of whole numbers."""
    bound = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if bound < 2 ** 53:                                  # floating point is exact here, and fast
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def _best(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, q_ids, q, tile, v_ids, v in zip(*(c.to_pylist() for c in batch.columns)):
                q_ids, v_ids = np.frombuffer(q_ids, np.int64), np.frombuffer(v_ids, np.int64)
                order = np.argsort(v_ids, kind="stable")
                v_ids = v_ids[order]
                vectors = np.frombuffer(v).reshape(len(v_ids), dim)[order]
                queries = np.frombuffer(q).reshape(len(q_ids), dim)
                out: list[tuple[np.ndarray, ...]] = []
                for at in range(0, len(q_ids), 512):
                    own = q_ids[at:at + 512]
                    score = products(queries[at:at + 512], vectors)
                    for query, line in zip(own, score):
                        good = np.flatnonzero(v_ids != query)
                        if len(good) > k:
                            line_ = line[good]
                            good = good[line_ >= np.partition(line_, -k)[-k]]
                        good = good[np.argsort(-line[good], kind="stable")[:k]]
                        out.append((np.full(len(good), query), v_ids[good], line[good]))
                columns = [np.concatenate(c) for c in zip(*out)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(np.full(len(columns[0]), tile))],
                                                 names=["query_id", "vec_id", "score", "tile"])
    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: its ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` says which of them are queries. Components
    are taken as floor(1024 * x), so scores are whole numbers. Ties go to the smaller id; a query never
    finds its own id. Vectors that are null, or hold a null, infinite or undefined component, take no part,
    nor do those without an id; vectors meet only others of their dimension. Fewer than ``k`` candidates
    are all returned. No vectors give no rows.
    """
    schema = "tile long, dim int, ids binary, matrix binary"
    tiles = stored(vectors.select("vec_id", "embedding").mapInArrow(_tiles, schema), "vector-tiles")
    asked = stored(vectors.where(is_query).select("vec_id", "embedding").mapInArrow(_tiles, schema), "query-tiles")
    # Every query tile meets every vector tile; whole tiles are paired, never single vectors.
    pairs = (asked.select("dim", F.col("ids").alias("q_ids"), F.col("matrix").alias("q"))
             .crossJoin(tiles.select(F.col("dim").alias("v_dim"), "tile", "ids", "matrix"))
             .where("dim = v_dim").drop("v_dim"))
    lists = pairs.mapInArrow(_best(k), "query_id long, vec_id long, score long, tile long")
    number = tiles.count()
    best = lambda keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))
    while number > FAN:
        number = -(-number // FAN)
        lists = lists.withColumn("tile", F.pmod(F.xxhash64("tile"), F.lit(number)))
        lists = lists.withColumn("rank", best(["query_id", "tile"])).where(F.col("rank") <= k).drop("rank")
    return lists.withColumn("rank", best(["query_id"])).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
