"""Removal of passages that repeat across documents, by suffix arrays of the text they may share.

Every string of ``length`` bytes has a fingerprint: the least hash of the short strings in it. Documents are
dealt to small units, and the units first exchange their fingerprints alone. A stretch of a text whose strings
have one fingerprint that another document has too then goes, with its bytes, to the task of that fingerprint,
so equal strings meet there. Their suffixes are sorted, and common prefixes of neighbours show which strings
are equal.

A passage that many documents have makes its fingerprints common, and the strings at its edges differ in
each document. Strings of common fingerprints are therefore sent one by one, each to the task of its own hash.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.llm.common import mixed, runs_of, text_buffer
from tierwise.llm.suffix_array import same_as_previous, sort_suffixes

#: Bytes of the short strings that are hashed.
_SHORT = 16
#: A bucket needs the lower half of a fingerprint only; the upper half chose the bucket.
_FIELDS = {"key": np.uint32, "doc": np.int64, "tag": np.uint16, "start": np.int32, "count": np.uint8}
_PACKED = "bucket int, sizes array<long>, " + ", ".join(f"{c} binary" for c in [*_FIELDS, "bytes"]) + ", gone binary"
_PACKED_ARROW = pa.schema([("bucket", pa.int32()), ("sizes", pa.list_(pa.int64())),
                           *[(c, pa.binary()) for c in [*_FIELDS, "bytes", "gone"]]])
_NO_ID = np.iinfo(np.int64).min
_GONE = np.dtype([("doc", np.int64), ("tag", np.uint16), ("first", np.int32), ("end", np.int32)])


def stretches(raw: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut texts into stretches of strings of one fingerprint: their document, start, number and fingerprint.

    A stretch begins at ``start`` and holds ``count`` strings, each one byte after the one before.
    """
    if len(raw) < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    code = mixed(np.arange(1, 257, dtype=np.uint64))[raw]
    factor, span = 0x9E3779B97F4A7C15, 1
    while span < _SHORT:                                 # each pass doubles the strings that are hashed
        code = code[:-span] * np.uint64(factor) + code[span:]
        factor = factor * factor % (1 << 64)
        span *= 2
    least = mixed(code)
    span, width = 1, length - _SHORT + 1
    while span < width:
        move = min(span, width - span)
        least = np.minimum(least[:-move], least[move:])
        span += move
    inside = np.zeros(len(least) + 1, np.int8)           # strings that cross the end of a text don't count
    long_ = np.diff(offsets) >= length
    inside[offsets[:-1][long_]] += 1
    inside[offsets[1:][long_] - length + 1] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    new = np.ones(len(least), bool)
    new[1:] = least[1:] != least[:-1]
    new[np.minimum(offsets[:-1], len(least) - 1)] = True
    new[np.flatnonzero(~inside[1:] & inside[:-1]) + 1] = True
    begin = np.flatnonzero(new)
    count = np.diff(np.append(begin, len(least)))
    begin, count = begin[inside[begin]], count[inside[begin]]
    doc = np.searchsorted(offsets, begin, "right") - 1
    return doc, begin, count, mixed(least[begin])        # least hashes are small; buckets need them spread evenly


def _fingerprint_sizes(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                _, _, count, key = stretches(*text_buffer(whole.column(0).slice(at, 1000)), length)
                keys, which = np.unique(key, return_inverse=True)
                size = np.bincount(which, count + length - 1, len(keys)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(size)], names=["key", "size"])
    return run


def common_fingerprints(docs: DataFrame, length: int, limit: int) -> np.ndarray:
    """Fingerprints whose stretches take more than about ``limit`` bytes, in order, estimated from a sample.

    The sample has some 200 stretches of a fingerprint at the limit. One that is missed costs memory, not results.
    """
    share = min(1.0, (16 << 10) / limit)
    some = docs.select("text") if share == 1 else docs.select("text").sample(share, seed=1)
    sizes = some.mapInArrow(_fingerprint_sizes(length), "key long, size long").groupBy("key").agg(F.sum("size").alias("size"))
    rows = sizes.where(F.col("size") > limit * share / 2).select("key").collect()
    return np.sort(np.array([r.key for r in rows], np.int64).view(np.uint64))


def _slices(sizes: np.ndarray, most: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Cut rows of these sizes into slices of at most ``most`` bytes, or of one row."""
    ends = np.cumsum(sizes)
    at = 0
    while at < len(ends):
        n = max(1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, "right")) - at)
        yield at, n
        at += n


@cache
def _zstd() -> pa.Codec:
    return pa.Codec("zstd", 1)


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted 32-bit keys as their differences, byte by byte, which compress better."""
    steps = np.diff(keys, prepend=keys[:1] * 0).astype(np.uint32)
    return _zstd().compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes(), asbytes=True)


def _unpacked_keys(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(_zstd().decompress(data, 4 * n, asbytes=True), np.uint8).reshape(4, n)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint32).ravel(), dtype=np.uint32)


_KEYS = "bucket int, unit long, n int, keys binary, twice binary"
_KEYS_ARROW = pa.schema([("bucket", pa.int32()), ("unit", pa.int64()), ("n", pa.int32()), ("keys", pa.binary()),
                         ("twice", pa.binary())])


def _bucket_of(key: np.ndarray, buckets: int) -> np.ndarray:
    return ((key >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _brief(key: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each fingerprint and its lower half."""
    return (_bucket_of(key, buckets).astype(np.uint64) << np.uint64(32)) + (key & np.uint64(0xFFFFFFFF))


def _runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Begin and end of each run of equal values."""
    cuts = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else values[:0]
    return zip(cuts.tolist(), [*cuts[1:].tolist(), len(values)])


def _fingerprints(length: int, buckets: int):
    """The distinct fingerprints of a unit of documents, by bucket, and which of them two of its documents have."""
    def run(docs: pa.Table) -> pa.Table:
        keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for at, n in _slices(docs["size"].to_numpy()):
            doc, _, _, key = stretches(*text_buffer(docs["text"].slice(at, n)), length)
            keys.append(_brief(key, buckets))
            owners.append(doc + at)
        key, owner = np.concatenate(keys), np.concatenate(owners)
        order = np.argsort(key, kind="stable")           # owners stay in order within a key
        key, owner = key[order], owner[order]
        begin = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else order
        twice = owner[begin] != owner[np.append(begin[1:], len(key)) - 1] if len(key) else begin > 0
        key = key[begin]
        unit = docs["unit"][0].as_py()
        bucket = key >> np.uint64(32)
        rows = [(int(bucket[a]), unit, b - a, _packed_keys(key[a:b].astype(np.uint32)), np.packbits(twice[a:b]).tobytes())
                for a, b in _runs(bucket)]
        return pa.Table.from_pylist([dict(zip(_KEYS_ARROW.names, r)) for r in rows], _KEYS_ARROW)
    return run


def _shared_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each unit, those of its fingerprints in a bucket that another document has too."""
    for table in runs_of(batches, "bucket"):
        rows = table.to_pylist()
        keys = np.concatenate([_unpacked_keys(r["keys"], r["n"]) for r in rows])
        shared = np.concatenate([np.unpackbits(np.frombuffer(r["twice"], np.uint8), count=r["n"]) for r in rows]) > 0
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        shared[order[1:][same]] = shared[order[:-1][same]] = True
        ends = np.cumsum([r["n"] for r in rows])
        out = []
        for r, end in zip(rows, ends.tolist()):
            some = keys[end - r["n"]:end][shared[end - r["n"]:end]]
            if len(some):
                out.append({"bucket": r["bucket"], "unit": r["unit"], "n": len(some), "keys": _packed_keys(some)})
        if out:
            yield pa.RecordBatch.from_pylist(out, _KEYS_ARROW)


def _spread(length: int, buckets: int, common: np.ndarray):
    """Pack the shared stretches of a unit of documents by bucket; copies within a slice are settled here.

    Stretches of ``common`` fingerprints are cut into single strings, which have their hash for a fingerprint.
    """
    def run(whole: pa.Table, shared: pa.Table) -> pa.Table:
        known = [(np.uint64(r["bucket"]) << np.uint64(32)) + _unpacked_keys(r["keys"], r["n"]) for r in shared.to_pylist()]
        known = np.sort(np.concatenate(known)) if known else np.zeros(0, np.uint64)
        return pa.Table.from_batches(pack(whole, known), _PACKED_ARROW)

    def pack(whole: pa.Table, known: np.ndarray) -> Iterator[pa.RecordBatch]:
        codec = _zstd()
        if len(known):
            for at, n in _slices(whole["size"].to_numpy()):
                batch = whole.slice(at, n)
                raw, offsets = text_buffer(batch.column(1))
                doc, begin, count, key = stretches(raw, offsets, length)
                brief = _brief(key, buckets)
                keep = known[np.minimum(np.searchsorted(known, brief), len(known) - 1)] == brief
                doc, begin, count, key = (v[keep] for v in (doc, begin, count, key))
                count_max = 255                          # longer stretches of one fingerprint are cut
                if (count > count_max).any():
                    parts = -(-count // count_max)
                    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                    doc, key = np.repeat(doc, parts), np.repeat(key, parts)
                    begin = np.repeat(begin, parts) + nth * count_max
                    count = np.minimum(np.repeat(count, parts) - nth * count_max, count_max)
                sums = np.zeros(len(raw) + 1, np.uint64)
                np.cumsum(mixed(np.arange(1, 257, dtype=np.uint64))[raw] * _power(len(raw)), out=sums[1:])
                single = np.isin(key, common)
                if single.any():
                    parts = np.where(single, count, 1)
                    single = np.repeat(single, parts)
                    doc, key, count = (np.repeat(v, parts) for v in (doc, key, np.where(parts > 1, 1, count)))
                    begin = _ranges(begin, parts)
                    places = begin[single]
                    key[single] = mixed((sums[places + length] - sums[places]) * _unpower(len(raw))[places])
                ids = batch.column(0).fill_null(_NO_ID).to_numpy()[doc]
                tags = batch.column(2).to_numpy()[doc].astype(np.uint16)
                starts = begin - offsets[doc]
                # Equal stretches: only those of the smallest id may be first; the others go at once.
                content = (sums[begin + count + length - 1] - sums[begin]) * _unpower(len(raw))[begin] + key
                order = np.lexsort((ids, content))
                head = np.ones(len(order), bool)
                head[1:] = content[order[1:]] != content[order[:-1]]
                smallest = ids[order][np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))]
                later = np.zeros(len(order), bool)
                later[order] = ids[order] > smallest
                drop = np.flatnonzero(later)             # in the order of the text; those that overlap are joined
                ends = starts[drop] + count[drop] + length - 1
                new = np.ones(len(drop), bool)
                new[1:] = (doc[drop[1:]] != doc[drop[:-1]]) | (starts[drop[1:]] > ends[:-1])
                gone = np.zeros(int(new.sum()), _GONE)
                gone["doc"], gone["tag"], gone["first"] = ids[drop[new]], tags[drop[new]], starts[drop[new]]
                gone["end"] = ends[np.append(new[1:], True)] if len(drop) else 0
                keep = np.flatnonzero(~later)
                bucket = _bucket_of(key[keep], buckets)
                keep = keep[np.argsort(bucket, kind="stable")]
                bucket = np.sort(bucket)
                fields = [v[keep].astype(t) for v, t in zip((key, ids, tags, starts, count), _FIELDS.values())]
                rows = []
                for a, b in _runs(bucket):
                    some = keep[a:b]
                    text = raw[_ranges(begin[some], count[some] + length - 1)]
                    columns = [f[a:b].tobytes() for f in fields] + [text.tobytes()]
                    rows.append([int(bucket[a]), [b - a, len(text)],
                                 *(codec.compress(c, asbytes=True) for c in columns), None])
                if len(gone):
                    rows.append([whole["unit"][0].as_py() % buckets, [0, 0], *[b""] * (len(_FIELDS) + 1), gone.tobytes()])
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _PACKED_ARROW.types)],
                                                     schema=_PACKED_ARROW)
    return run


_powers: dict[int, np.ndarray] = {}


def _power(n: int, base: int = 0xD1342543DE82EF95) -> np.ndarray:
    """The first ``n`` powers of an odd number, modulo 2 ** 64."""
    if len(_powers.get(base, ())) < n:
        powers = np.full(max(n, 5 << 20), base, np.uint64)
        powers[0] = 1
        _powers[base] = np.multiply.accumulate(powers)
    return _powers[base][:n]


def _unpower(n: int) -> np.ndarray:
    return _power(n, pow(0xD1342543DE82EF95, -1, 1 << 64))


def _ranges(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All indexes of the ranges that begin at ``begin``, one range after the other."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - (ends - length), length)


def _repeats(key, doc, tag, start, count, text, length: int) -> np.ndarray:
    """Spans of strings that also begin in a document with a smaller id, among stretches sorted by key."""
    size = count.astype(np.int64) + length - 1
    first = np.cumsum(size) - size
    padded = np.concatenate([text, np.zeros(length + 8, np.uint8), np.array([255], np.uint8)])
    wanted = np.zeros(len(padded), bool)
    wanted[_ranges(first, count.astype(np.int64))] = True
    order = sort_suffixes(padded, wanted, length)
    heads = np.flatnonzero(~same_as_previous(padded, order, length))
    ids = np.repeat(doc, size)
    smallest = np.minimum.reduceat(ids[order], heads)
    later = np.zeros(len(padded), bool)
    later[order] = ids[order] > np.repeat(smallest, np.diff(np.append(heads, len(order))))
    begin = np.flatnonzero(later[1:] & ~later[:-1]) + 1
    if later[0]:
        begin = np.append(0, begin)
    end = np.flatnonzero(later[:-1] & ~later[1:]) + length
    owner = np.searchsorted(first, begin, "right") - 1
    spans = np.zeros(len(begin), _GONE)
    spans["doc"], spans["tag"] = doc[owner], tag[owner]
    spans["first"] = begin - first[owner] + start[owner]
    spans["end"] = end - first[owner] + start[owner]
    return spans


def _find(length: int, chunk_bytes: int = 2 << 20):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")

        def spans(found: np.ndarray) -> Iterator[pa.RecordBatch]:
            for at in range(0, len(found), 50_000):
                part = found[at:at + 50_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part["doc"].copy(), mask=part["doc"] == _NO_ID), pa.array(part["tag"].astype(np.int32)),
                     pa.array(part["first"].copy()), pa.array(part["end"].copy())], names=["id", "tag", "first", "end"])

        packed: list[list[np.ndarray]] = []
        for batch in batches:
            for row in batch.to_pylist():
                if row["gone"]:
                    yield from spans(np.frombuffer(row["gone"], _GONE))
                else:
                    n, size = row["sizes"]
                    packed.append([np.frombuffer(codec.decompress(row[c], n * np.dtype(t).itemsize, asbytes=True), t)
                                   for c, t in _FIELDS.items()]
                                  + [np.frombuffer(codec.decompress(row["bytes"], size, asbytes=True), np.uint8)])
        if not packed:
            return
        key, doc, tag, start, count, text = (np.concatenate(c) for c in zip(*packed))
        packed.clear()
        size = count.astype(np.int64) + length - 1
        first = np.cumsum(size) - size
        order = np.lexsort((doc, key))
        head = np.flatnonzero(np.append(True, key[order[1:]] != key[order[:-1]]))
        last = np.append(head[1:], len(order)) - 1
        shared = np.repeat(doc[order[head]] != doc[order[last]], last - head + 1)
        order = order[shared]                            # fingerprints of at least two documents
        if not len(order):
            return
        # Equal strings have equal fingerprints, so chunks of whole fingerprints are sorted on their own.
        ends = np.cumsum(size[order])
        new = np.flatnonzero(np.append(True, key[order[1:]] != key[order[:-1]]))
        chunk = (ends[new] - size[order[new]]) // chunk_bytes
        cuts = [*new[np.append(True, chunk[1:] != chunk[:-1])].tolist(), len(order)]
        for a, b in zip(cuts, cuts[1:]):
            some = order[a:b]
            yield from spans(_repeats(key[some], doc[some], tag[some], start[some], count[some],
                                      text[_ranges(first[some], size[some])], length))
    return run


def _remove(docs: pa.Table, found: pa.Table) -> pa.Table:
    """The documents of a unit without the spans found in them."""
    spans: dict[tuple, list[tuple[int, int]]] = {}
    for doc_id, tag, first, end in zip(*(found[c].to_pylist() for c in ("id", "tag", "first", "end"))):
        spans.setdefault((doc_id, tag), []).append((first, end))
    out = []
    for doc_id, text, code in zip(*(docs[c].to_pylist() for c in ("doc_id", "text", "code"))):
        content = text.encode()
        merged: list[list[int]] = []
        for span in sorted(spans.get((doc_id, code), ())):
            if merged and span[0] <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], span[1])
            else:
                merged.append([*span])
        edges = [0, *(e for s in merged for e in s), len(content)]
        out.append((doc_id, len(content), merged, b"".join(content[a:b] for a, b in zip(edges[::2], edges[1::2]))))
    types = (pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())), pa.binary())
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 4, types)],
                                names=["doc_id", "n_bytes", "spans", "kept"])


def remove_repeated_passages(docs: DataFrame, length: int = 50, bucket_bytes: int = 16 << 20,
                             unit_bytes: int = 4 << 20, common_bytes: int = 5 << 20) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also begins in a smaller ``doc_id``.

    Texts are UTF-8 bytes, a null one is empty, and strings never cross documents. They are judged on the
    input, not on what is left. Returns ``doc_id``, ``n_bytes``, the removed ``spans`` (begin and end) and
    the ``kept`` bytes. A null id is smaller than any other. Rows that share an id never shorten each
    other; those of them that differ in text are told apart by 16 bits of a hash. Other columns are
    ignored, and an empty table gives an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), (F.xxhash64(text).bitwiseAND(0xFFFF)).cast("int").alias("code"),
                       F.octet_length(text).cast("long").alias("size"))
    total = docs.agg(F.sum("size")).first()[0] or 1
    buckets, units = math.ceil(total / bucket_bytes), math.ceil(total / unit_bytes)
    common = common_fingerprints(docs, length, common_bytes)
    # Three steps read the documents by unit; Spark shuffles their texts once for all of them.
    unit_of = lambda doc_id, code: F.pmod(F.xxhash64(F.col(doc_id).cast("long"), code), F.lit(units)).alias("unit")
    by_unit = docs.select("*", unit_of("doc_id", "code")).groupBy("unit")
    by_bucket = lambda df: df.repartitionById(buckets, F.col("bucket"))
    shared = by_bucket(by_unit.applyInArrow(_fingerprints(length, buckets), _KEYS)) \
        .sortWithinPartitions("bucket").mapInArrow(_shared_fingerprints, _KEYS)
    packed = by_unit.cogroup(shared.groupBy("unit")).applyInArrow(_spread(length, buckets, common), _PACKED)
    spans = by_bucket(packed).mapInArrow(_find(length), "id long, tag int, first int, end int")
    return by_unit.cogroup(spans.select("*", unit_of("id", "tag")).groupBy("unit")).applyInArrow(
        _remove, "doc_id long, n_bytes long, spans array<array<long>>, kept binary")
