"""Licence notices against a plain search. All texts are made up for the test, around public notices."""

import random
import re

from tierwise.llm import queries
from tierwise.llm.licenses import NOTICES, PHRASES, find_notices

SCHEMA = "doc_id long, text string, words string, spans int, label string"


def _texts():
    rnd = random.Random(2)
    pieces = ["of the", "in the", "license", "MIT", "mit License", "apache-license", "GENERAL public", "license.",
              "CC BY-NC 4.0", "\u00c9t\u00e9", "x\x7fy", "public license", "apache", "0", "or without"]
    texts = [" ".join(rnd.choices(pieces, k=rnd.randint(0, 60))) for _ in range(60)]
    return texts + [None, "", "mit", "mit license " * 3000, *texts[:5]]


def test_phrases_are_found_wherever_they_stand(spark, tmp_path):
    texts = _texts()
    rows = [(k if k != 7 else None, t, "clash", 1, "clash") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[3:6], SCHEMA).repartition(3)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text, *_ in rows + rows[3:6]:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
        at = [(k, PHRASES[p], p in queries.COUNTED) for p in PHRASES for k in range(len(words))
              if words[k:k + len(p.split())] == p.split()]
        plain = [(k, label) for k, label, counted in at if counted]
        join = lambda labels: ",".join(sorted(set(labels)))
        expected.append((doc_id, len(words), len(plain), min(plain)[0] if plain else None, max(plain)[0] if plain else None,
                         join(label for _, label in plain), join(label for _, label, _ in at), float(bool(at))))
    found = [tuple(r) for r in queries.license_notices(spark, str(tmp_path)).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_changed_notices_still_count(spark):
    filler = "some words of the text around it "
    rows = []
    for k, notice in enumerate(NOTICES):
        words = notice.split()
        edited = words[:4] + ["really", "now"] + words[4:7] + words[8:]
        rows += [(2 * k, filler * 5 + " ".join(edited).upper() + " " + filler * 4), (2 * k + 1, filler + " ".join(words[::-1]))]
    found = {r.doc_id: r for r in find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, label in enumerate(NOTICES.values()):
        assert [s.label for s in found[2 * k].spans] == [label] and found[2 * k].spans[0].begin == 35
        assert not found[2 * k + 1].spans


def test_empty_table(spark):
    assert find_notices(spark.createDataFrame([], SCHEMA)).isEmpty()
