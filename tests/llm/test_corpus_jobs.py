"""The corpus jobs against brute force, on small tables with nulls, ties, copies and clashing columns.

All texts are made up for the test.
"""

import os
import random
import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tierwise.llm.exact_dedup import copy_groups, distinct_texts
from tierwise.llm.line_dedup import drop_repeated_lines
from tierwise.llm.mixing import mix_sources
from tierwise.llm.near_dedup import near_groups
from tierwise.llm.packing import encode_pieces, place_pieces, plan_sequences
from tierwise.llm.passage_dedup import _fingerprints, _spread, common_fingerprints, remove_repeated_passages
from tierwise.llm.sharding import shard_by_bytes
from tierwise.llm.suffix_array import sort_suffixes
from tierwise.llm.tokens import TextEncoder
from tierwise.llm.topk import top_k
from tierwise.llm.toxicity import Trie, fit_toxicity, score_toxicity
from tierwise.llm.wavelet import WaveletMatrix, read_token_files, write_matrix, write_token_files

SCHEMA = "doc_id long, text string, lang string, source string, size string, shard string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _texts():
    rnd = random.Random(5)
    words = ["".join(rnd.choices("abcdefghiklmnoprstu", k=rnd.randint(2, 8))) for _ in range(400)]
    make = lambda n: " ".join(rnd.choices(words, k=n))
    lines = [make(12) for _ in range(6)]
    texts = [make(rnd.randint(1, 120)) for _ in range(40)] + [None, "", " \n\t ", "a", "word " * 3000]
    base = make(100).split()
    for k in range(8):                                   # near copies that chain
        base[rnd.randrange(100)] = f"changed{k}"
        texts.append(" ".join(base))
    texts += ["\n".join([make(5), *lines, make(5)]) for _ in range(3)] + texts[:5] * 2
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None, [None, "b", "a"][k % 3], "clash", "clash") for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing(docs, none, texts):
    encode = TextEncoder(TOKENIZER).ids
    found, sequences = defaultdict(dict), defaultdict(list)
    for r in place_pieces(encode_pieces(docs, TOKENIZER, 256), 256).collect():
        found[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4")
        sequences[r.sequence_id].append((r.offset, r.length))
    for k, text in texts.items():
        assert np.concatenate([found[k][s] for s in sorted(found[k])]).tolist() == [*encode(text).tolist(), 0]
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert place_pieces(encode_pieces(none, TOKENIZER)).count() == 0


def test_plan_needs_no_more_sequences_than_best_fit_item_by_item():
    for seed in range(4):
        rnd = random.Random(seed)
        counts = {n: rnd.randint(0, 9) for n in range(1, 101)}
        rooms, number = [], 0
        for n in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
            k = bisect_left(rooms, n)
            number += k == len(rooms)
            insort(rooms, (rooms.pop(k) if k < len(rooms) else 100) - n)
        used = set()
        ranks = defaultdict(list)
        for n, rank, each, sequence, _ in sorted(plan_sequences(counts, 100)):
            ranks[n].append((rank, each, sequence))
        for n, parts in ranks.items():
            for (rank, each, sequence), end in zip(parts, [*(p[0] for p in parts[1:]), counts[n]]):
                used |= {sequence + k // each for k in range(end - rank)}
        assert len(used) <= number


def test_encoder_equals_the_tokenizer():
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(TOKENIZER)
    encode = TextEncoder(TOKENIZER).ids
    for text in ["a  b", "\n\nx", " x ", "a\tb c", "a \nb", "don't, it's 12,5!?", "é\n\n ü", "a,b. c..", "x y z",
                 "<|endoftext|> z", "a <|endoftext|> b", "a<|endoftext|>\n", "日本 語。", "a b*** c_d_ e-' f\"", "x'# y#'s\nÉté ß&&&\nz"]:
        assert encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_shards(docs, none, texts):
    rows = shard_by_bytes(docs, 4).collect()
    slots, size = defaultdict(list), defaultdict(int)
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").encode()) + 16
        slots[r.shard].append(r.slot)
        size[r.shard] += r.size
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) - min(size.values()) <= 2 * max(r.size for r in rows)
    assert shard_by_bytes(none).count() == 0


def test_shards_are_even_and_keep_copies_together(spark):
    rnd = random.Random(9)
    texts = ["x" * rnd.randint(300, 500) + str(k) for k in range(3000)]
    texts += [t for t in texts[:40] for _ in range(rnd.randint(1, 20))] + ["much copied " * 30] * 700
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shards, size = defaultdict(set), defaultdict(int)
    for r in shard_by_bytes(docs, 8).collect():
        shards[r.text].add(r.shard)
        size[r.shard] += r.size
    # The text with 700 copies fills more than a shard; all others are whole.
    assert {t for t, s in shards.items() if len(s) > 1} == {texts[-1]}
    mean = sum(size.values()) / 8
    assert len(size) == 8 and all(abs(s - mean) < 0.03 * mean for s in size.values())


def test_exact_copies(docs, none, texts):
    groups = defaultdict(list)
    for k, text in texts.items():
        groups[text or ""].append(k)
    for r in copy_groups(docs).collect():
        group = groups[texts[r.doc_id] or ""]
        assert (r.keep_id, r.group_size) == (max(group), len(group))
    small = distinct_texts(docs, bucket_bytes=2000)      # buckets overflow and are partitioned again
    assert sorted(r.doc_id for r in small.collect()) == sorted(map(max, groups.values()))
    assert distinct_texts(none).count() == 0


def test_near_groups(docs, none, texts):
    sets = {}
    for k, text in texts.items():
        words = (text or "").lower().split()
        sets[k] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_groups(docs).collect()} \
        == {k: (len(sets[k]), root[k]) for k in sets}
    assert near_groups(none).count() == 0


def test_one_of_each_near_group_stays_whatever_its_id(spark, none):
    words = [f"word{k}" for k in range(100)]
    near, other, third = " ".join(words), " ".join(words[::-1]), " ".join(words[::3])
    rows = [(None, other), (None, third), (None, None), (None, ""), (7, near), (7, near + " end"), (3, near + " stop"),
            (None, near + " last"), (8, other + " end")]
    left = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "")
    assert sorted(map(str, map(tuple, left.collect()))) \
        == sorted(map(str, [(8, other + " end"), (None, third), (None, None), (None, ""), (3, near + " stop")]))
    assert corpus_pipeline.drop_near_copies(spark, none, "").count() == 0


def test_mix(docs, none, texts):
    rows = mix_sources(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(7)).collect()))
    taken, target, largest = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        assert 0 <= r.copies <= 2 and r.size == len((texts[r.doc_id] or "").split())
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
        largest[r.source] = max(largest[r.source], r.size)
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1e-6 for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(r.size for r in rows)) < 1e-6
    assert mix_sources(none).count() == 0


@pytest.mark.parametrize("bucket_bytes", [5 << 20, 2000])    # the small one makes many fingerprints common
def test_repeated_passages(docs, none, texts, bucket_bytes):
    first = {}
    for r in sorted(remove_repeated_passages(docs, bucket_bytes=bucket_bytes, unit_bytes=9000, common_bytes=bucket_bytes).collect(), key=lambda r: r.doc_id):
        content = (texts[r.doc_id] or "").encode()
        gone = bytearray(len(content))
        for i in range(len(content) - 49):
            if first.setdefault(content[i:i + 50], r.doc_id) < r.doc_id:
                gone[i:i + 50] = b"\1" * 50
        assert bytes(r.kept) == bytes(c for c, g in zip(content, gone) if not g)
    assert remove_repeated_passages(none).count() == 0


def test_a_passage_of_all_documents_is_spread_over_tasks(spark):
    rnd = random.Random(6)
    make = lambda n: "".join(rnd.choices("abcdefghiklmnoprstu ", k=n))
    passage = make(60)
    rows = [(k, make(60) + passage + make(60), 0, 180, 0) for k in range(2000)]
    names = ["doc_id", "text", "code", "size", "unit"]
    common = common_fingerprints(spark.createDataFrame(rows, names), 50, 15_000)
    unit = pa.Table.from_arrays([pa.array(c) for c in zip(*rows)], names=names)
    every = _fingerprints(50, 64)(unit)
    largest = []
    for keys in (common[:0], common):
        size = defaultdict(int)
        part = _spread(50, 64, keys)(unit, every)
        for bucket, (_, n) in zip(part["bucket"].to_pylist(), part["sizes"].to_pylist()):
            size[bucket] += n
        largest.append(max(size.values()) / np.median([*size.values()]))
    assert largest[0] > 3 and largest[1] < 1.5


def test_suffix_order():
    rnd = np.random.default_rng(3)
    for letters in (1, 2, 5):
        text = np.concatenate([rnd.integers(0, letters, 500), np.zeros(60), [255]]).astype(np.uint8)
        wanted = rnd.random(len(text)) < 0.5
        wanted[500:] = False
        order = sort_suffixes(text, wanted, 50)
        heads = [text[p:p + 50].tobytes() for p in order]
        assert heads == sorted(heads) and sorted(order) == np.flatnonzero(wanted).tolist()


def test_repeated_lines(docs, none, texts):
    seen = set()
    for r in sorted(drop_repeated_lines(docs).collect(), key=lambda r: r.doc_id):
        lines = (texts[r.doc_id] or "").split("\n")
        gone = set()
        for i in range(len(lines)):
            for end in range(i + 1, len(lines) + 1):
                run = tuple(lines[i:end])
                if len(run) >= 3 or len(" ".join(run).split()) >= 50 or len(run) == len(lines):
                    gone |= {*range(i, end)} if run in seen else set()
                    seen.add(run)
        assert r.text == "\n".join(line for i, line in enumerate(lines) if i not in gone)
    assert drop_repeated_lines(none).count() == 0


def test_repeated_lines_shorter_than_a_window(spark):
    long_, half, rest = "one " * 50, "two " * 30, "three " * 20
    rows = ["\n".join(["a", long_, half, rest, "b"]), long_, f"c\n{long_}", f"{half}\n{rest}\nd", f"{half}\ne", "b", "b"]
    left = drop_repeated_lines(spark.createDataFrame([*enumerate(rows)], "doc_id long, text string"))
    assert [r.text for r in left.orderBy("doc_id").collect()] == [rows[0], "", "c", "d", rows[4], "b", ""]


def test_token_files(docs, none, texts):
    encode = TextEncoder(TOKENIZER).ids
    start = 0
    for r in sorted(read_token_files(write_token_files(docs, TOKENIZER, file_tokens=2000)).collect()):
        ids = np.append(encode(texts[r.doc_id]), [2]).astype("<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert read_token_files(write_token_files(none, TOKENIZER)).count() == 0


def test_wavelet_matrix_reads_counts_and_finds():
    tokens = (np.random.default_rng(2).pareto(1, 150_000) * 3).clip(0, 50_000).astype("<u4")
    matrix = WaveletMatrix(write_matrix(tokens, [1], [len(tokens)]))
    assert (matrix.tokens() == tokens).all()
    for i in (0, 65_535, 65_536, 149_999):
        assert matrix[i] == tokens[i]
    for token in (0, 3, 70):
        places = np.flatnonzero(tokens == token)
        assert matrix.count(token) == len(places) and matrix.count(token, 100_000) == (places < 100_000).sum()
        assert matrix.find(token, len(places) - 1) == places[-1]


def test_top_k(spark):
    rnd = random.Random(4)
    rows = [(k, [rnd.choice([-0.5, 0.0, 0.25, 1.0]) for _ in range(4)]) for k in range(60)]
    odd = [(60, None), (61, [1.0, None, 0.0, 0.0]), (62, [float("nan")] * 4), (63, [float("inf"), 0.0, 0.0, 0.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    expected = []
    for q, a in rows[::20]:
        scores = sorted((-sum(int(1024 * x) * int(1024 * y) for x, y in zip(a, b)), v) for v, b in rows if v != q)
        expected += [(q, n + 1, v, -s) for n, (s, v) in enumerate(scores[:5])]
    assert sorted(map(tuple, top_k(vectors, F.col("vec_id") % 20 == 0, 5).collect())) == sorted(expected)
    assert top_k(vectors.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_lexicon_finds_one_mistake():
    trie = Trie({"moron": True, "abcd": False})
    assert [trie.match(w) for w in ("moron", "morons", "abcdef", "maron", "oron", "morron", "meran", "abd")] \
        == [2, 2, 2, 1, 1, 1, 0, 0]


def test_toxicity_on_held_out_documents(spark, sf001, none):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(docs, labels.where(~held_out))
    rows = score_toxicity(docs.where("lang = 'en'"), model).join(labels.where(held_out), "doc_id").collect()
    assert sum((r.score >= 0.3) == (r.toxic == 1) for r in rows) >= 0.97 * len(rows)
    assert model.score('a "moron" he said') < model.score("you moron")
    assert score_toxicity(none, fit_toxicity(none, labels)).count() == 0


def test_pipeline_keeps_columns_of_any_name(spark, sf0001, tmp_path):
    labels = spark.read.parquet(f"{sf0001}/labels.parquet")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    clashing = ["source_no", "size", "score", "group_size", "copy", "copies", "others", "row"]
    docs = docs.withColumns({c: F.concat(F.lit(f"{c} "), "doc_id") for c in clashing})
    stages = dict(corpus_pipeline.STAGES)
    for name in list(stages)[:-1]:
        kept = stages[name](spark, docs, str(tmp_path)).persist()
        assert kept.columns == docs.columns and 0 < kept.count()
        assert kept.where(" or ".join(f"not {c} <=> concat('{c} ', doc_id)" for c in clashing)).isEmpty()
        docs = kept
    assert stages["packing"](spark, docs, str(tmp_path)).agg(F.sum("length")).first()[0] > docs.count()
