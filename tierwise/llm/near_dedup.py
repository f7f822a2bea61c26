"""Near-duplicate documents by fast similarity sketches, banding and exact verification.

A sketch has a fixed number of bins. In each round every shingle falls into a hashed bin, and empty
bins keep their least value; after as many rounds as there are bins, a round fills one given bin with
certainty. Large sets fill all bins in a few rounds, so a sketch costs about as much as reading the set.
Documents that agree in a whole band of bins form families; within a family, full sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.llm.common import mixed, runs_of, text_buffer
from tierwise.operators.graph import components
from tierwise.session import stored

#: A pair at the threshold of 0.8 meets in no band with probability (1 - 0.8 ** 7) ** 50, about 8e-6.
BANDS, ROWS = 50, 7
#: Documents of a family compared at once; larger families are compared block by block.
BLOCK = 1500

_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _codes() -> np.ndarray:
    """A random odd number for every byte, the same for A-Z as for a-z."""
    codes = mixed(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    codes[65:91] = codes[97:123]
    return codes


_CODES = _codes()


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def shingle_sets(raw: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles of so many lower-cased words.

    ``raw`` has the texts' bytes, ``offsets`` where each begins. A text of fewer words has one shingle
    of all its words; one without words has none.
    """
    blank = _SPACE[raw]
    edge = np.ones(len(raw) + 1, bool)
    edge[1:-1] = blank[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(~blank & edge[:-1])
    edge[:-1] |= blank
    breaks = np.flatnonzero(edge)
    ends = breaks[np.searchsorted(breaks, starts, "right")]
    # Every word's polynomial, taken from running sums and moved to position 0.
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_CODES[raw] * _powers(_BASE, len(raw)), out=sums[1:])
    word = mixed((sums[ends] - sums[starts]) * _powers(_UNBASE, len(raw) + 1)[starts])
    first = np.searchsorted(starts, offsets)
    factors = _powers(_BASE, words + 1)
    joint = np.zeros(max(len(word) - words + 1, 0), np.uint64)
    for k in range(words if len(joint) else 0):
        joint += word[k:k + len(joint)] * factors[k + 1]
    joint = mixed(joint)
    sets = []
    for a, b in zip(first.tolist(), first[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(joint[a:b - words + 1]))
        elif b > a:
            sets.append(mixed((word[a:b] * factors[1:b - a + 1]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(word[:0])
    return sets


def sketches(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """A sketch of each set that isn't empty; a bin of two sketches is equal as often as the sets overlap."""
    value = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    out = np.zeros(len(sets) * bins, np.uint64)          # 0: still empty
    none = np.uint64(0xFFFFFFFF)
    for turn in range(2 * bins):
        code = mixed(value + np.uint64(turn * 0x632BE59BD9B4E019 & (2**64 - 1)))
        at = (code >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32) if turn < bins else np.uint64(turn - bins)
        least = np.full(len(out), none, np.uint64)
        np.minimum.at(least, owner * bins + at.astype(np.int64), code & none)
        fill = (least != none) & (out == 0)
        out[fill] = least[fill] | np.uint64(turn + 1 << 32)
        open_ = (out.reshape(-1, bins) == 0).any(1)
        if not open_.any():
            break
        some = open_[owner]
        value, owner = value[some], owner[some]
    return out.reshape(-1, bins)


def _features(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = _powers(_BASE, ROWS + 1)[1:]
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                sets = shingle_sets(*text_buffer(batch.column(1)), words)
                full = [k for k, s in enumerate(sets) if len(s)]
                codes = np.zeros((len(sets), 2), np.uint64)
                bands = [None] * len(sets)
                if full:
                    # Compact the sketch in slices, so that its working arrays stay small.
                    for lo in range(0, len(full), 250):
                        some = full[lo:lo + 250]
                        bins = sketches([sets[k] for k in some], BANDS * ROWS).reshape(-1, BANDS, ROWS)
                        keys = mixed((bins * factors).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
                        for k, key in zip(some, keys.view(np.int64)):
                            bands[k] = key
                    for k in full:
                        codes[k] = mixed(sets[k]).sum(), mixed(sets[k] ^ np.uint64(_BASE)).sum()
                codes = codes.view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(2), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(codes[:, 0]), pa.array(codes[:, 1]), pa.array(bands, pa.list_(pa.int64()))],
                    names=["doc_id", "code", "n_shingles", "set_a", "set_b", "bands"])
    return run


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of a block of sets."""
    n = len(sets)
    inside = np.zeros(n * n, np.int32)
    order = np.argsort(np.concatenate(sets), kind="stable")
    value = np.concatenate(sets)[order]
    owner = np.repeat(np.arange(n), [len(s) for s in sets])[order]
    begin = np.flatnonzero(np.r_[True, value[1:] != value[:-1]])
    count = np.diff(np.r_[begin, len(value)])
    frequent = begin[count > max(8, n // 16)]
    for c in range(2, max(8, n // 16) + 1):              # shingles of few documents: add up their pairs
        rows = begin[count == c]
        for at in range(0, len(rows), max(1, 500_000 // (c * c))):
            who = owner[rows[at:at + max(1, 500_000 // (c * c)), None] + np.arange(c)]
            np.add.at(inside, (who[:, :, None] * n + who[:, None, :]).ravel(), 1)
    inside = inside.reshape(n, n)
    for at in range(0, len(frequent), 1024):             # of many: a matrix product
        some = frequent[at:at + 1024]
        has = np.zeros((n, len(some)), np.float32)
        for k, b in enumerate(some):
            has[owner[b:b + count[np.searchsorted(begin, b)]], k] = 1
        inside += (has @ has.T).astype(np.int32)
    return inside


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the least index that links reach; a link joins sets at least so similar."""
    size = np.array([len(s) for s in sets])
    both = overlaps(sets)
    link = 100 * both.astype(np.int64) >= percent * (size[:, None] + size - both)
    np.fill_diagonal(link, True)
    label = np.arange(len(sets))
    while True:
        new = np.where(link, label, len(sets)).min(1)
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def near_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates of each document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked when their sets of ``words``-word shingles, with A-Z in lower case, have a
    Jaccard similarity of at least ``percent`` hundredths. ``component_id`` is the smallest ``doc_id``
    that links reach, and that document is ``kept``. Documents without words, or a null text, are linked
    with nothing. Rows with a null id take part but name no group. Other columns are ignored; an empty
    table gives an empty one.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("code"))
    features = stored(texts.mapInArrow(_features(words), "doc_id long, code long, n_shingles long, set_a long, "
                                       "set_b long, bands array<long>"), "shingle-features")
    # Equal sets are one node of the graph; their first document stands for them.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "code", "bands")).alias("first")
    nodes = stored(features.where("n_shingles > 0").groupBy("set_a", "set_b").agg(first)
                   .select(F.monotonically_increasing_id().alias("node"), "set_a", "set_b",
                           "first.doc_id", "first.code", "first.bands"), "shingle-sets")
    keys = nodes.select("node", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    families = components(keys.join(shared, "key").select(F.col("node").alias("a"), "b").where("a != b"))

    blocks = F.ceil(F.col("n") / F.lit(BLOCK)).cast("int")
    sizes = families.groupBy("root").agg(F.count("*").alias("n")).select("root", blocks.alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    units = (families.join(sizes, "root").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("node", F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other")).alias("unit"))
             .join(nodes.select("node", F.col("doc_id").alias("id"), F.col("code").alias("c")), "node"))
    members = units.join(texts, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("c") == F.col("code")))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for family in runs_of(batches, "unit"):
            node = family.column("node").to_numpy()
            order = np.argsort(node, kind="stable")
            sets = shingle_sets(*text_buffer(family.column("text")), words)
            least = node[order][linked([sets[k] for k in order], percent)]
            yield pa.RecordBatch.from_arrays([pa.array(node[order]), pa.array(least)], names=["a", "b"])

    links = stored(members.select("unit", "node", "text").repartition("unit").sortWithinPartitions("unit")
                   .mapInArrow(verify, "a long, b long").where("a != b"), "near-links")
    groups = components(links)
    least = (groups.join(nodes.select("node", "doc_id"), "node").groupBy("root")
             .agg(F.min("doc_id").alias("component_id")))
    named = (groups.join(least, "root").join(nodes.select("node", "set_a", "set_b"), "node")
             .select("set_a", "set_b", "component_id")
             .unionByName(nodes.join(groups, "node", "left_anti")
                          .select("set_a", "set_b", F.col("doc_id").alias("component_id"))))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (features.join(named, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of near-duplicates: the one with the smallest ``doc_id``, a null one last.

    Rows are told apart by a key of their own, as a ``doc_id`` may be null or occur twice. They keep all
    of their columns, whatever their names.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")),
                  "near-dedup-rows")
    groups = near_groups(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    ids = rows.select("row", "doc.doc_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    kept = (groups.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row")
            .groupBy("component_id").agg(F.min(order)["row"].alias("row")).select("row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")
