"""Mixing of sources to target weights by pivotal rounding.

A source's target asks for the same number of copies of each of its documents, mostly not a whole one.
Fractions are rounded in pairs: words move at random from one document of a pair to the other until
one of them is taken or left out as a whole, and the other goes on to the next pair. The words taken
stay the same in each step and every document keeps its chance. Small blocks are rounded first; what is
left of each, one document, is rounded with that of other blocks, level by level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwise.llm.common import WORD
from tierwise.session import stored

#: Documents rounded one after another in a block, on average.
BLOCK = 128

#: One pair: s is what the block carries so far, x the next document; mass is in words.
#: The larger the move that one direction allows, the less often it is chosen, so chances are kept.
_PAIR = """
aggregate(items, named_struct('doc_id', cast(null as bigint), 'size', 0L, 'mass', 0D,
                              'taken', cast(array() as array<bigint>)),
  (s, x) -> CASE
    WHEN s.size = 0 THEN named_struct('doc_id', x.doc_id, 'size', x.size, 'mass', x.mass, 'taken', s.taken)
    WHEN shiftrightunsigned(xxhash64({seed}, s.doc_id, x.doc_id), 11) / 9007199254740992D
         * (least(s.size - s.mass, x.mass) + least(s.mass, x.size - x.mass)) < least(s.mass, x.size - x.mass)
    THEN IF(s.size - s.mass <= x.mass,
            named_struct('doc_id', x.doc_id, 'size', x.size, 'mass', x.mass - (s.size - s.mass),
                         'taken', array_append(s.taken, s.doc_id)),
            named_struct('doc_id', s.doc_id, 'size', s.size, 'mass', s.mass + x.mass, 'taken', s.taken))
    ELSE IF(s.mass <= x.size - x.mass,
            named_struct('doc_id', x.doc_id, 'size', x.size, 'mass', x.mass + s.mass, 'taken', s.taken),
            named_struct('doc_id', s.doc_id, 'size', s.size, 'mass', s.mass - (x.size - x.mass),
                         'taken', array_append(s.taken, x.doc_id)))
  END)
"""


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target words of each source from its ``source`` and ``source_size``; one row for each source.

    Sources take ``weights`` in turn, by code point, null last. Together they get ``share`` times all
    words, in proportion to their weights; none gets over ``most`` times its own, and what it can't
    take goes to the others. Adds ``target`` and ``source_no``.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    all_ = Window.partitionBy()
    ranked = (sizes.withColumn("source_no", turn)
              .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                 (F.col("source_no") - 1) % len(weights) + 1))
              .withColumn("limit", F.col("source_size") * float(most)))
    # Sources reach their limit in the order of limit / weight; level: words for each unit of weight then.
    order = Window.orderBy(F.col("limit") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda c: F.coalesce(F.sum(c).over(order), F.lit(0.0))
    level = ((F.sum("source_size").over(all_) * share - earlier("limit"))
             / (F.sum("weight").over(all_) - earlier("weight")))
    ranked = ranked.withColumn("level", level).withColumn("at_limit", F.col("limit") < F.col("level") * F.col("weight"))
    last = F.max(F.when(~F.col("at_limit"), F.col("level"))).over(all_)
    return ranked.select("source", "source_no", "source_size", F.when(F.col("at_limit"), F.col("limit"))
                         .otherwise(F.least("limit", last * F.col("weight"))).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 7) -> DataFrame:
    """Say how many ``copies`` of each document the mix takes; adds ``size``, ``source_size``, ``target``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. A document's size is its number of words, 0 for a
    null or blank text, of which the mix takes no copies. Rows of a source that share a ``doc_id``, or
    have none, are taken or left out together. Added columns replace input columns of the same name.
    Equal input and ``seed`` give equal results, in whatever order rows come. An empty table gives an
    empty one.
    """
    added = ["size", "source_size", "target", "copies", "source_no"]
    docs = docs.drop(*added).withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    units = stored(docs.groupBy("source", "doc_id").agg(F.sum("size").alias("size")), "mix-sizes")
    totals = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("units"))
    targets = stored(source_targets(totals, weights, share, most)
                     .join(totals.select(F.col("source").alias("s"), "units"), F.col("source").eqNullSafe(F.col("s")))
                     .drop("s").withColumn("rate", F.coalesce(F.expr("try_divide(target, source_size)"), F.lit(0.0))),
                     "mix-targets")
    largest = targets.agg(F.max("units")).first()[0] or 0

    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    items = (units.join(targets.select("source", "source_no", "units", "rate"), same(units, targets)).drop("source")
             .withColumn("mass", (F.col("rate") - F.floor("rate")) * F.col("size")).where("mass > 0")
             .select("source_no", "units", "doc_id", "size", "mass"))
    taken = None
    level = 0
    while True:
        width = BLOCK ** (level + 1)
        last = largest <= width
        block = F.pmod(F.xxhash64("doc_id", F.lit(seed + level)), F.ceil(F.col("units") / F.lit(width)))
        blocks = (items.groupBy("source_no", "units", block.alias("block"))
                  .agg(F.sort_array(F.collect_list(F.struct("doc_id", "size", "mass"))).alias("items"))
                  .select("source_no", "units", F.expr(_PAIR.format(seed=seed + level)).alias("s"))
                  .select("source_no", "units", "s.*"))
        blocks = stored(blocks, "mix-blocks")
        rounded = blocks.select("source_no", F.explode("taken").alias("doc_id"))
        taken = rounded if taken is None else taken.unionByName(rounded)
        items = blocks.select("source_no", "units", "doc_id", "size", "mass")
        if last:
            # One document of each source is left; it is taken if that comes nearer to the target.
            taken = taken.unionByName(items.where("2 * mass >= size").select("source_no", "doc_id"))
            break
        level += 1

    known = targets.select(F.col("source").alias("__source"), "source_no", "source_size", "target", "rate")
    taken = taken.select(F.col("source_no").alias("__no"), F.col("doc_id").alias("__id"), F.lit(1).alias("__more"))
    extra = F.coalesce(F.col("__more"), F.lit(0))
    return (docs.join(known, docs["source"].eqNullSafe(known["__source"]))
            .join(taken, (F.col("source_no") == F.col("__no")) & F.col("doc_id").eqNullSafe(F.col("__id")), "left")
            .withColumn("copies", F.when(F.col("size") > 0, F.floor("rate") + extra).otherwise(0).cast("int"))
            .drop("__source", "__no", "__id", "__more", "rate", "source_no"))
