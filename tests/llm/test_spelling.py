"""Spelling groups against a comparison of all pairs of words. All words are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from tierwise.llm.spelling import letter_runs, spelling_groups, trie_nodes


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def _words():
    rnd = random.Random(4)
    words = {"".join(rnd.choices("abé", k=rnd.randint(3, 7))) for _ in range(300)} | {"x" * 3000, "x" * 3001}
    words = sorted(words)
    rnd.shuffle(words)
    return {w: rnd.choice([1, 2, 3, 11, 60, 60, 300]) for w in words}


@pytest.mark.parametrize("partitions", [1, 7])
def test_groups_equal_a_comparison_of_all_pairs(spark, partitions):
    counts = _words()
    rows = [(w, n, "clash") for w, n in counts.items()] + [(None, 9, "clash")]
    words = spark.createDataFrame(rows, "word string, times int, form string") \
        .withColumn("n", F.explode(F.sequence(F.lit(1), "times"))).repartition(partitions)
    known = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 4}
    forms = {}
    expected = {}
    for w, n in known.items():
        near = sorted((-known[v], v) for v in known if _near(w, v))
        forms[w] = near[0][1] if near and -near[0][0] >= 5 * n else None
        expected[w] = [forms[w], w, n, len(near), forms[w] and known[forms[w]]]
    for w, row in expected.items():
        while forms[row[1]]:
            row[1] = forms[row[1]]
    found = {r.word: list(r)[1:] for r in spelling_groups(words, letters=4, least=2).collect()}
    assert found == expected


def test_nodes_are_the_same_across_parts(spark):
    words = sorted(_words())
    rows = trie_nodes(spark.createDataFrame([(w,) for w in words], "key string").repartition(5)).collect()
    numbers = {}
    for r in rows:
        assert len(r.nodes) == len(r.key)
        for k, node in enumerate(r.nodes):
            assert numbers.setdefault(r.key[:k + 1], node) == node
    assert len(set(numbers.values())) == len(numbers)
    assert [r.key for r in sorted(rows, key=lambda r: r.id)] == words


def test_runs_and_empty_table(spark):
    row = spark.createDataFrame([("It's ÉTé, x2Y×z œuvre",)], "text string").select(letter_runs(F.col("text")).alias("r")).first()
    assert row.r == ["it", "s", "Été", "x", "y×z", "uvre"]
    assert spelling_groups(spark.createDataFrame([], "word string")).isEmpty()


def test_word_tables_are_not_broadcast(spark):
    words = spark.createDataFrame([("letters",)] * 40 + [("leters",)] * 5, "word string")
    plan = spelling_groups(words)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
