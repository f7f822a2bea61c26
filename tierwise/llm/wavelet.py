"""Token files as wavelet matrices: one compressed file for each shard of documents.

The first plane holds the top bit of every token in order; each next plane holds the next bit after the
tokens were parted by the bit before. With counts of ones kept for each block, a token can be read,
counted or looked up anywhere in the file by unpacking a few blocks.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwise.llm.tokens import encoder
from tierwise.session import new_run_dir, stored

_MAGIC = b"WVM1"
#: Bits of a block.
_BLOCK = 1 << 16


def write_matrix(tokens: np.ndarray, doc_ids: list[int | None], lengths: list[int]) -> bytes:
    """A file's content: a header, then each document's id and length, then the planes' blocks."""
    codec = pa.Codec("zstd", 1)
    bits = max(1, int(tokens.max(initial=0)).bit_length())
    part = tokens.astype(np.uint16 if bits <= 16 else np.uint32)
    planes, blocks = [], []
    starts = np.arange(0, len(part), _BLOCK)
    for shift in range(bits - 1, -1, -1):
        one = (part & 1 << shift) != 0
        packed = np.packbits(one)
        sizes = []
        for at in range(0, len(packed), _BLOCK // 8):
            block = packed[at:at + _BLOCK // 8].tobytes()
            small = codec.compress(block, asbytes=True)
            blocks.append(small if len(small) < len(block) else block)
            sizes.append(len(blocks[-1]))
        ones = np.add.reduceat(np.bitwise_count(packed), starts // 8, dtype=np.int64).tolist() if len(part) else []
        planes.append({"zeros": len(part) - sum(ones), "ones": ones, "sizes": sizes})
        part = np.concatenate([part.compress(~one), part.compress(one)])
    docs = codec.compress(json.dumps([doc_ids, lengths]).encode(), asbytes=True)
    head = json.dumps({"n": len(part), "planes": planes, "docs": len(docs),
                       "docs_raw": len(json.dumps([doc_ids, lengths]).encode())}).encode()
    return b"".join([_MAGIC, len(head).to_bytes(8, "little"), head, docs, *blocks])


class WaveletMatrix:
    """Reads a file of :func:`write_matrix`; blocks are unpacked when they are needed."""

    def __init__(self, content: bytes) -> None:
        if content[:4] != _MAGIC:
            raise ValueError("not a wavelet matrix")
        self._content = content
        self._codec = pa.Codec("zstd")
        size = int.from_bytes(content[4:12], "little")
        head = json.loads(content[12:12 + size])
        at = 12 + size
        docs = content[at:at + head["docs"]]
        self.doc_ids, self.lengths = json.loads(self._codec.decompress(docs, head["docs_raw"], asbytes=True))
        at += head["docs"]
        self._n = head["n"]
        self._planes = []
        for plane in head["planes"]:
            places = at + np.cumsum([0, *plane["sizes"]])
            self._planes.append((plane["zeros"], np.cumsum([0, *plane["ones"]]), places))
            at = int(places[-1])

    def __len__(self) -> int:
        return self._n

    def _block(self, plane: int, k: int) -> np.ndarray:
        places = self._planes[plane][2]
        block = self._content[places[k]:places[k + 1]]
        bits = min(_BLOCK, self._n - k * _BLOCK)
        if len(block) < -(-bits // 8):
            block = self._codec.decompress(block, -(-bits // 8), asbytes=True)
        return np.unpackbits(np.frombuffer(block, np.uint8), count=bits)

    def _ones(self, plane: int, i: int) -> int:
        """Ones of a plane before position ``i``."""
        k, rest = divmod(i, _BLOCK)
        return int(self._planes[plane][1][k]) + (int(self._block(plane, k)[:rest].sum()) if rest else 0)

    def __getitem__(self, i: int) -> int:
        """The token at position ``i``."""
        if not 0 <= i < self._n:
            raise IndexError(i)
        token = 0
        for plane, (zeros, _, _) in enumerate(self._planes):
            bit = int(self._block(plane, i // _BLOCK)[i % _BLOCK])
            ones = self._ones(plane, i)
            i = zeros + ones if bit else i - ones
            token = token << 1 | bit
        return token

    def _path(self, token: int, i: int) -> tuple[int, int]:
        """Where the token's occurrences begin below the last plane, and where those before ``i`` end."""
        low = 0
        for plane, (zeros, _, _) in enumerate(self._planes):
            a, b = self._ones(plane, low), self._ones(plane, i)
            low, i = (zeros + a, zeros + b) if token >> len(self._planes) - 1 - plane & 1 else (low - a, i - b)
        return low, i

    def count(self, token: int, before: int | None = None) -> int:
        """Occurrences of ``token``, in the whole file or before a position."""
        if token < 0 or token >> len(self._planes):
            return 0
        low, high = self._path(token, self._n if before is None else before)
        return high - low

    def find(self, token: int, k: int) -> int:
        """The position of the ``k``-th occurrence of ``token``, from 0."""
        if not 0 <= k < self.count(token):
            raise IndexError(k)
        i = self._path(token, 0)[0] + k
        for plane in range(len(self._planes) - 1, -1, -1):
            zeros, ones, _ = self._planes[plane]
            bit = token >> len(self._planes) - 1 - plane & 1
            nth = i - zeros if bit else i
            before = ones if bit else np.minimum(np.arange(len(ones)) * _BLOCK, self._n) - ones
            block = int(np.searchsorted(before, nth, "right")) - 1
            i = block * _BLOCK + int(np.flatnonzero(self._block(plane, block) == bit)[nth - before[block]])
        return i

    def tokens(self) -> np.ndarray:
        """All tokens in order."""
        part = np.zeros(self._n, np.uint16 if len(self._planes) <= 16 else np.uint32)
        for plane in range(len(self._planes) - 1, -1, -1):
            zeros, ones, _ = self._planes[plane]
            blocks = [self._block(plane, k) for k in range(len(ones) - 1)]
            one = np.concatenate(blocks).astype(bool) if blocks else np.zeros(0, bool)
            whole = np.empty_like(part)
            part[zeros:] |= part.dtype.type(1 << len(self._planes) - 1 - plane)
            whole[np.flatnonzero(~one)] = part[:zeros]
            whole[np.flatnonzero(one)] = part[zeros:]
            part = whole
        return part.astype("<u4")


def write_token_files(docs: DataFrame, tokenizer_file: str, end: int = 2, file_tokens: int = 2 << 20) -> DataFrame:
    """Write the ids of all documents in ascending ``doc_id`` order, and list the files.

    Each document is its ids and then ``end``; a null or empty text is ``end`` alone. Null ids come first;
    rows that share an id are written one after another. Returns ``path``, ``part`` and ``nth`` (files in
    order), and ``start``, the ids in all files before. Files lie in the shared folder; a task that is
    repeated writes new ones, and only those of the run that counts are listed.
    """
    folder = new_run_dir(docs.sparkSession, "token-files")
    last = np.array([end], "<u4")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, place = fs.FileSystem.from_uri(folder)
        store.create_dir(place, recursive=True)
        encode = encoder(tokenizer_file).ids
        part, nth = TaskContext.get().partitionId(), 0
        ids: list[np.ndarray] = []
        doc_ids: list[int | None] = []
        held = 0

        def put() -> pa.RecordBatch:
            name = f"{part:06d}-{nth:06d}-{uuid.uuid4().hex}.wvm"
            with store.open_output_stream(f"{place}/{name}") as out:
                out.write(write_matrix(np.concatenate(ids), doc_ids, [len(x) for x in ids]))
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([part], pa.int32()), pa.array([nth], pa.int32()),
                                               pa.array([held], pa.int64())], names=["path", "part", "nth", "tokens"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids.append(np.concatenate([encode(text), last]))
                doc_ids.append(doc_id)
                held += len(ids[-1])
                if held >= file_tokens:
                    yield put()
                    ids, doc_ids, held, nth = [], [], 0, nth + 1
        if ids:
            yield put()

    files = stored(docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
                   .mapInArrow(write, "path string, part int, nth int, tokens long"), "token-file-list")
    before = Window.orderBy("part", "nth").rowsBetween(Window.unboundedPreceding, -1)   # one row for each file
    return files.select(F.concat(F.lit(folder + "/"), "path").alias("path"), "part", "nth",
                        F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents in the listed files: ``doc_id``, ``start`` over all files, ``n_tokens``, ``ids_crc32``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, place = fs.FileSystem.from_uri(path)
                with store.open_input_file(place) as file:
                    matrix = WaveletMatrix(file.read())
                tokens = matrix.tokens()
                ends = np.cumsum(matrix.lengths)
                begins = ends - matrix.lengths
                codes = [zlib.crc32(tokens[a:b]) for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(matrix.doc_ids, pa.int64()), pa.array(begins + start),
                                                  pa.array(matrix.lengths, pa.int64()), pa.array(codes, pa.int64())],
                                                 names=["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("path", "start").repartition(max(1, files.count()), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
