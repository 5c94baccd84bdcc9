"""Token ids of a corpus as compressed shards that answer queries in place.

Each shard is a wavelet matrix: one bit-plane per id bit, with running counts
of ones, so that a reader can fetch single tokens, count an id in a range and
find its n-th occurrence without decoding the rest. Shards are rows of Parquet
files, written by Spark's committer, so any storage and any retried task work.
"""

from __future__ import annotations

import os
import string
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonepulse.llm.tables import corpus_table, staged, tokenizer_file
from zonepulse.llm.words import text_bytes

BLOCK = 512
SHARD_SCHEMA = ("part int, seq int, n_tokens long, doc_ids array<long>, doc_ends array<long>, "
                "zeros array<long>, planes array<binary>, counts array<binary>")


class WaveletMatrix:
    """Sequence of small integers stored as bit-planes, highest bit first."""

    def __init__(self, n: int, zeros: list[int], planes: list[bytes], counts: list[bytes]):
        self.n, self.zeros, self.planes = n, zeros, planes
        self.counts = [np.frombuffer(c, np.uint32) for c in counts]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> "WaveletMatrix":
        zeros, planes, counts = [], [], []
        for shift in range(bits - 1, -1, -1):
            bit = ((ids >> shift) & 1).astype(bool)
            packed = np.packbits(np.pad(bit, (0, -len(bit) % BLOCK)), bitorder="little")
            ones = np.bitwise_count(packed.view(np.uint64)).reshape(-1, BLOCK // 64).sum(1)
            planes.append(packed.tobytes())
            counts.append(np.concatenate(([0], np.cumsum(ones))).astype(np.uint32).tobytes())
            # Taking by place is twice as fast as by a mask.
            left = ids[np.flatnonzero(~bit)]
            zeros.append(len(left))
            ids = np.concatenate((left, ids[np.flatnonzero(bit)]))
        return cls(len(ids), zeros, planes, counts)

    def _bit(self, level: int, i: int) -> int:
        return self.planes[level][i >> 3] >> (i & 7) & 1

    def _ones(self, level: int, i: int) -> int:
        """Ones of a plane before position ``i``."""
        block = i // BLOCK
        rest = int.from_bytes(self.planes[level][block * BLOCK // 8:(i + 7) // 8], "little")
        return int(self.counts[level][block]) + (rest & ((1 << (i - block * BLOCK)) - 1)).bit_count()

    def __getitem__(self, i: int) -> int:
        value = 0
        for level, zeros in enumerate(self.zeros):
            bit, ones = self._bit(level, i), self._ones(level, i)
            value, i = value << 1 | bit, zeros + ones if bit else i - ones
        return value

    def rank(self, token: int, end: int) -> int:
        """How often ``token`` occurs before position ``end``."""
        start = 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones(level, start), self._ones(level, end)
            one = token >> (len(self.zeros) - 1 - level) & 1
            start, end = (zeros + a, zeros + b) if one else (start - a, end - b)
        return end - start

    def select(self, token: int, k: int) -> int:
        """Position of occurrence ``k`` (from 0) of ``token``; -1 if there are fewer."""
        if k < 0 or k >= self.rank(token, self.n):
            return -1
        low, high = 0, self.n
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (low, mid) if self.rank(token, mid) > k else (mid, high)
        return low

    def decode(self) -> np.ndarray:
        """All tokens in order."""
        values = np.zeros(self.n, np.uint32)
        for level in range(len(self.zeros) - 1, -1, -1):
            bit = np.unpackbits(np.frombuffer(self.planes[level], np.uint8), count=self.n,
                                bitorder="little").astype(bool)
            above = np.empty_like(values)
            above[np.flatnonzero(~bit)] = values[:self.zeros[level]]
            above[np.flatnonzero(bit)] = values[self.zeros[level]:] | np.uint32(1 << (len(self.zeros) - 1 - level))
            values = above
        return values


class WordEncoder:
    """Encodes texts piece by piece, each distinct piece once.

    Texts are cut at ASCII white space, around ASCII digits, and between ASCII
    letters and punctuation. Right for tokenizers that drop white space and
    never join tokens across such cuts. Apostrophes and the signs of special
    tokens stay with their neighbours. Known pieces are kept up to
    ``capacity``, then those that the texts at hand don't have are forgotten.
    """

    JOINED, LETTER, DIGIT, SIGN, SPACE = range(5)

    def __init__(self, definition: str, capacity: int = 300_000):
        # Spark's tasks fill the cores; more threads in each would only cost time and memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.capacity, self.known = capacity, {}
        special = {c for t in self.tokenizer.get_added_tokens_decoder().values() for c in t.content if not c.isalpha()}
        self.kinds = np.full(256, self.JOINED, np.uint8)
        for chars, kind in ((string.ascii_letters, self.LETTER), (string.digits, self.DIGIT),
                            (string.punctuation, self.SIGN), (string.whitespace, self.SPACE)):
            self.kinds[[ord(c) for c in chars if kind == self.SPACE or c not in special | {"'"}]] = kind
        cut = ~np.eye(5, dtype=bool)
        cut[self.DIGIT, self.DIGIT] = True
        cut[self.JOINED, :self.SPACE] = cut[:self.SPACE, self.JOINED] = False
        self.cut = cut.ravel()
        self.plain_letters = self._keeps_letters()

    def _keeps_letters(self) -> bool:
        """Whether a run of ASCII letters reaches the merges as one word in lower case."""
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        return bool(normal and split) and [w for w, _ in split.pre_tokenize_str(
            normal.normalize_str(string.ascii_letters))] == [string.ascii_letters.lower()]

    def _pieces(self, texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
        """(first piece of each text and the end, all pieces)."""
        offsets, data = text_bytes(texts)
        kinds = self.kinds[np.frombuffer(data, np.uint8)]
        first = np.ones(len(kinds) + 1, bool)
        first[1:-1] = self.cut[kinds[:-1] * np.uint8(5) + kinds[1:]]
        first[offsets] = True
        borders = np.flatnonzero(first)
        full = kinds[borders[:-1]] != self.SPACE
        pieces = pa.LargeStringArray.from_buffers(len(full), pa.py_buffer(borders), pa.py_buffer(data))
        return (np.searchsorted(borders[:-1][full], offsets), pieces.filter(pa.array(full)).dictionary_encode())

    def _encode_new(self, pieces: list[str]) -> Iterator[list[int]]:
        for at in range(0, len(pieces), 20_000):
            part = pieces[at:at + 20_000]
            words = [self.plain_letters and p.isascii() and p.isalpha() for p in part]
            others = iter(self.tokenizer.encode_batch_fast(
                [p for p, word in zip(part, words) if not word], add_special_tokens=False))
            for p, word in zip(part, words):
                yield [t.id for t in self.tokenizer.model.tokenize(p.lower())] if word else next(others).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ends of each text's ids with a leading 0, ids of all texts)."""
        ends, coded = self._pieces(texts)
        codes, pieces = np.asarray(coded.indices, np.int64), coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.known.get, pieces))
        new = [i for i, ids in enumerate(found) if ids is None]
        if len(self.known) + len(new) > self.capacity:
            self.known = {p: ids for p, ids in zip(pieces, found) if ids is not None}
        for i, ids in zip(new, self._encode_new([pieces[i] for i in new])):
            found[i] = array("I", ids).tobytes()
            if len(self.known) < self.capacity:
                self.known[pieces[i]] = found[i]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        flat, starts = np.frombuffer(b"".join(found), np.uint32), np.cumsum(sizes) - sizes
        each = sizes[codes]
        filled = np.concatenate(([0], np.cumsum(each)))
        ids = flat[np.repeat(starts[codes] - filled[:-1], each) + np.arange(filled[-1])]
        return filled[ends], ids


_ENCODERS: dict[str, WordEncoder] = {}


def write_shards(docs: DataFrame, definition: str, end_id: int, shard_tokens: int = 1_000_000,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode ``docs`` and store their ids as wavelet-matrix shards in id order.

    Every text (null: empty) is encoded whole and ``end_id`` is appended.
    Shards hold whole documents and about ``shard_tokens`` ids, more only
    when one document has more. Equal or null ids keep all their rows, nulls
    first. Other columns are ignored. Returns the stored shards.
    """
    import json
    vocabulary = json.loads(definition)
    highest = max([end_id, *vocabulary["model"]["vocab"].values(), *(t["id"] for t in vocabulary["added_tokens"])])
    bits, key = int(highest).bit_length(), f"{zlib.crc32(definition.encode()):08x}"
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _ENCODERS:
            _ENCODERS[key] = WordEncoder(shared.value)
        part, seq, held, doc_ids, lengths, size = TaskContext.get().partitionId(), 0, [], [], [], 0

        def shard() -> pa.RecordBatch:
            m = WaveletMatrix.build(np.concatenate(held).astype(np.uint16 if bits <= 16 else np.uint32), bits)
            row = [part, seq, m.n, doc_ids, np.cumsum(lengths), m.zeros, m.planes, [c.tobytes() for c in m.counts]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 3, *[pa.list_(pa.binary())] * 2]
            names = [c.split()[0] for c in SHARD_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, kinds)], names=names)

        for whole in batches:
            for at in range(0, len(whole), 2500):
                batch = whole.slice(at, 2500)
                ends, ids = _ENCODERS[key].encode(batch.column(1))
                for doc_id, a, b in zip(batch.column(0).to_pylist(), ends[:-1], ends[1:]):
                    if size and size + b - a + 1 > shard_tokens:
                        yield shard()
                        seq, held, doc_ids, lengths, size = seq + 1, [], [], [], 0
                    held += [ids[a:b], np.array([end_id], np.uint32)]
                    doc_ids.append(doc_id)
                    lengths.append(int(b - a) + 1)
                    size += lengths[-1]
        if size:
            yield shard()

    ordered = docs.select(id_column, text_column).repartitionByRange(id_column).sortWithinPartitions(id_column)
    return staged(ordered.mapInArrow(shards, SHARD_SCHEMA), "token-shards")


def read_documents(shards: DataFrame) -> DataFrame:
    """One row per stored document: its place in the whole id sequence, length and checksum.

    ``start`` counts the ids of all documents before it. Only one row per
    written partition is added up in order.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                ids = WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["counts"]).decode().astype("<u4")
                ends = [0, *row["doc_ends"]]
                n = len(row["doc_ids"])
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["part"]] * n, pa.int32()), pa.array([row["seq"]] * n, pa.int32()),
                    pa.array(row["doc_ids"], pa.int64()), pa.array(ends[:-1], pa.int64()),
                    pa.array(np.diff(ends), pa.int64()),
                    pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])], pa.int64())],
                    names=["part", "seq", "doc_id", "local", "n_tokens", "ids_crc32"])

    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = shards.select("part", "seq", F.col("n_tokens").alias("n"))
    parts = (sizes.groupBy("part").agg(F.sum("n").alias("n"))
             .select("part", before(Window.orderBy("part")).alias("part_start")))
    starts = sizes.select("part", "seq", before(Window.partitionBy("part").orderBy("seq")).alias("shard_start"))
    found = shards.mapInArrow(documents, "part int, seq int, doc_id long, local long, n_tokens long, ids_crc32 long")
    return (found.join(starts.join(parts, "part"), ["part", "seq"])
            .select("doc_id", (F.col("part_start") + F.col("shard_start") + F.col("local")).alias("start"),
                    "n_tokens", "ids_crc32"))


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ids of all documents as shards, then list the documents found in them."""
    docs = corpus_table(spark, data_dir, "documents")
    return read_documents(write_shards(docs, tokenizer_file("word_bpe_49k.json"), end_id=2))
