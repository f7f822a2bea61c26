"""Words that differ from a much commoner one by a single letter.

All words form a trie, and all reversed words another; each node has a number. A word split at some place is a
pair of nodes, one for the letters before it and one for those after it. Two words are neighbours if they have
a pair in common when both skip the letter at that place, or when one skips it and the other has none there.
A pair with a skipped letter fits one word for each letter at most, so its group stays small.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.llm.common import runs_of
from tierwise.session import stored

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PART_BITS = 40
_SPLIT, _DOUBLED, _SKIPPED = 0, 1, 2


def _matched(left: DataFrame, right: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join by sorting both sides.

    Word tables compress so well that their files look small enough to broadcast, but their rows fill the driver.
    """
    return left.join(right.hint("merge"), on, how)


def letter_runs(text: Column) -> Column:
    """Runs of Latin letters (A to Z and U+00C0 to U+00FF) in a text, A to Z in lower case; none for a null."""
    runs = F.split(F.coalesce(text, F.lit("")), "[^A-Za-zÀ-ÿ]+")
    return F.transform(F.array_remove(runs, ""), lambda run: F.translate(run, _UPPER, _UPPER.lower()))


def _shared(a: str, b: str) -> int:
    """How many letters two words have in common at their beginning."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    k = 0
    while a[k] == b[k]:
        k += 1
    return k


def _number_nodes(lasts: dict[int, tuple[int, str]]):
    """Number the trie nodes of sorted words, part by part.

    ``lasts`` has each part's place among the parts and its last word. The nodes of that word may go on in the
    next part, so their numbers are the part's and their depth, which every task can work out.
    """
    ends = [word for _, word in sorted(lasts.values())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in runs_of(batches, "part"):
            place, last = lasts[part["part"][0].as_py()]
            base = place << _PART_BITS
            free = base + len(last) + 1
            before, nodes = ends[place - 1] if place else "", []
            words = part["key"].to_pylist()
            for k in range(1, _shared(words[0], before) + 1):
                nodes.append((bisect_left(ends, before[:k]) << _PART_BITS) + k)
            for at in range(0, len(words), 10_000):
                some, out = words[at:at + 10_000], []
                for word in some:
                    same, path = _shared(word, before), _shared(word, last)
                    nodes = nodes[:same] + [*range(base + same + 1, base + path + 1)]
                    new = len(word) - len(nodes)
                    nodes += range(free, free + new)
                    free += new
                    before = word
                    out.append(nodes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(some), pa.array(range(base + at, base + at + len(some)), pa.int64()),
                     pa.array(out, pa.list_(pa.int64()))], names=["key", "id", "nodes"])
    return run


def trie_nodes(keys: DataFrame) -> DataFrame:
    """Each distinct ``key`` with an ``id`` that grows in their order and the numbers of its trie ``nodes``."""
    parts = stored(keys.repartitionByRange("key").sortWithinPartitions("key").withColumn("part", F.spark_partition_id()),
                   "trie-parts")
    ends = parts.groupBy("part").agg(F.max("key").alias("last")).orderBy("part").collect()      # a row for each part
    lasts = {r["part"]: (k, r["last"]) for k, r in enumerate(ends)}
    return parts.repartition("part").sortWithinPartitions("part", "key").mapInArrow(
        _number_nodes(lasts), "key string, id long, nodes array<long>")


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words`` (``word``, ``n``, all distinct): its ``id``, ``n_near`` and ``best`` near word.

    ``best`` has ``less``, the negative ``n``, and ``id``; the least of them is the commonest near word, of
    equal ones the first in code-point order. Both are null for words without near ones.
    """
    forward = trie_nodes(words.select(F.col("word").alias("key"))).withColumnsRenamed({"key": "word", "nodes": "heads"})
    backward = trie_nodes(words.select(F.reverse("word").alias("key"))).select(F.reverse("key").alias("word"), F.col("nodes").alias("tails"))
    known = stored(_matched(_matched(words, forward, "word"), backward, "word"), "trie-words")

    root = F.array(F.lit(0).cast("long"))
    size = F.size("letters")
    head, tail = (lambda k: F.get("heads", k)), (lambda k: F.get("tails", k))
    # Of equal letters in a row only the last is skipped, so that a shorter word is met once.
    skipped = F.transform(F.sequence(F.lit(0), size - 1), lambda k: F.struct(
        head(k).alias("head"), tail(size - 1 - k).alias("tail"),
        F.when(F.get("letters", k) == F.get("letters", k + 1), _DOUBLED).otherwise(_SKIPPED).alias("kind")))
    split = F.transform(F.sequence(F.lit(0), size), lambda k: F.struct(
        head(k).alias("head"), tail(size - k).alias("tail"), F.lit(_SPLIT).alias("kind")))
    pairs = known.where("word != ''").select("id", (-F.col("n")).alias("less"), F.concat(root, "heads").alias("heads"),
                         F.concat(root, "tails").alias("tails"), F.split("word", "").alias("letters")) \
        .select("id", "less", F.explode(F.concat(skipped, split)).alias("pair")).select("id", "less", "pair.*")
    groups = pairs.groupBy("head", "tail").agg(F.sort_array(F.collect_list(F.struct("less", "id", "kind"))).alias("all")) \
        .where(F.size("all") > 1)
    # A split word and one that skips a doubled letter meet again where the last of its kind is skipped.
    near = F.filter("all", lambda o: (o["id"] != F.col("one.id")) & (o["kind"] + F.col("one.kind") != _DOUBLED))
    found = groups.select("all", F.explode("all").alias("one")).select(F.col("one.id").alias("id"), near.alias("near")) \
        .where(F.size("near") > 0).groupBy("id").agg(
            F.sum(F.size("near")).alias("n_near"),
            F.min(F.struct(F.get("near", 0)["less"].alias("less"), F.get("near", 0)["id"].alias("id"))).alias("best"))
    return _matched(known.select("id", "word", "n"), found, "id", "left")


def _last_forms(links: DataFrame) -> DataFrame:
    """Follow ``id`` to ``form`` to the end, doubling the steps in each round."""
    links = stored(links, "spelling-links")
    while True:
        onward = links.select(F.col("id").alias("form"), F.col("form").alias("next"))
        links = stored(_matched(links, onward, "form", "left").select(
            "id", F.coalesce("next", "form").alias("form"), F.col("next").isNotNull().alias("moved")), "spelling-links")
        if links.where("moved").isEmpty():
            return links.select("id", F.col("form").alias("root"))


def spelling_groups(words: DataFrame, letters: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """Group the spellings of words: each word with the commoner word that it may be a slip of.

    ``words`` has one ``word`` for each occurrence; nulls and words of fewer than ``letters`` code points or
    ``least`` occurrences are left out. Two words are near if one inserted, deleted or replaced code point
    makes them equal. A word's ``form`` is its commonest near word (ties: the first in code-point order) if
    that is at least ``times`` as common, else null; ``root`` is the end of the chain of forms.
    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. Other columns are ignored.
    """
    counted = stored(words.where(F.char_length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least),
                     "word-counts")
    common = -F.col("best.less") >= times * F.col("n")
    near = stored(near_words(counted).select("id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                             F.when(common, F.col("best.id")).alias("form_id"),
                                             F.when(common, -F.col("best.less")).alias("form_n")), "near-words")
    roots = _last_forms(near.where("form_id is not null").select("id", F.col("form_id").alias("form")))
    name = lambda key, column: near.select(F.col("id").alias(key), F.col("word").alias(column))
    named = _matched(near, roots.withColumnRenamed("root", "root_id"), "id", "left")
    named = _matched(_matched(named, name("form_id", "form"), "form_id", "left"), name("root_id", "root"), "root_id", "left")
    return named.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
