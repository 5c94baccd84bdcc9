"""Byte-level BPE with reuse of encoded text chunks.

Texts are cut where a rolling hash of their last bytes hits a fixed pattern,
so a passage that several documents share is cut alike in all of them and
encoded once per worker. A cut may fall inside a word; the ids around each cut
are then replaced by those of a short text around it that starts and ends at
sure token boundaries, widened until both sides agree with the chunks' ids.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.llm.tables import corpus_table, tokenizer_file, with_fields

#: How byte-level BPE of this family splits text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: A token always starts at a space between two visible ASCII characters.
SURE = re.compile(rb"(?<=[!-~]) (?=[!-~])")

_GEAR = np.random.default_rng(5).integers(0, 2**32, 256, dtype=np.uint32)


def byte_of_symbol() -> dict[str, int]:
    """The printable stand-in of each byte in a byte-level vocabulary."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def cuts(data: bytes, bits: int = 10, window: int = 16) -> list[int]:
    """Ends of content-defined chunks of about 2**bits bytes, never inside a character."""
    raw = np.frombuffer(data, np.uint8)
    if len(raw) <= window:
        return [len(raw)]
    gear, h = _GEAR[raw], np.zeros(len(raw) - window, np.uint32)
    for i in range(window):
        h += gear[i:i + len(h)] << np.uint32(i)
    at = np.flatnonzero((h >> np.uint32(15)) & np.uint32(2**bits - 1) == 0) + window
    return [*at[(raw[at] & 0xC0) != 0x80].tolist(), len(raw)]


class ChunkedBpe:
    """Encoder and decoder with a bounded memory of encoded chunks."""

    def __init__(self, definition: str, capacity_bytes: int = 64_000_000):
        import tiktoken
        d = json.loads(definition)
        special, symbols = {t["content"]: t["id"] for t in d["added_tokens"]}, byte_of_symbol()
        ranks = {bytes(symbols[c] for c in t): i for t, i in d["model"]["vocab"].items() if t not in special}
        self.bpe = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.special = special
        self.split_special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.bytes_of = {i: b for b, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
        self.sizes = np.zeros(max(self.bytes_of) + 1, np.int64)
        for i, b in self.bytes_of.items():
            self.sizes[i] = len(b)
        self.capacity, self.held, self.known = capacity_bytes, 0, {}

    def _ids(self, data: bytes) -> np.ndarray:
        return np.array(self.bpe.encode_ordinary(data.decode()), np.uint32)

    def _chunk(self, data: bytes) -> np.ndarray:
        ids = self.known.get(data)
        if ids is None:
            ids = self._ids(data)
            if self.held > self.capacity:
                self.held, self.known = 0, {}
            self.known[data] = ids
            self.held += 5 * len(data)
        return ids

    def _plain(self, data: bytes) -> np.ndarray:
        """Ids of a text without special tokens, from its chunks."""
        ends = cuts(data)
        if len(ends) == 1:
            return self._ids(data)
        starts = [0, *ends[:-1]]
        ids = np.concatenate([self._chunk(data[a:b]) for a, b in zip(starts, ends)])
        borders = np.concatenate(([0], np.cumsum(self.sizes[ids])))
        out, done, i = [], 0, 0
        while i < len(ends) - 1:
            cut = ends[i]
            left = self._before(data, cut, done)
            right, j = None, i
            while right is None:
                j += 1
                right = self._after(data, ends[j - 1], ends[j] if j < len(ends) else len(data))
            a, b = np.searchsorted(borders, [left, right])
            if borders[a] != left or borders[b] != right:
                raise AssertionError("a sure token boundary lies inside a token")
            out += [ids[np.searchsorted(borders, done):a], self._ids(data[left:right])]
            done, i = right, j
        return np.concatenate([*out, ids[np.searchsorted(borders, done):]])

    @staticmethod
    def _before(data: bytes, cut: int, least: int) -> int:
        """The last sure boundary before ``cut``, not before ``least``."""
        width = 64
        while True:
            low = max(least, cut - width)
            found = [m.start() for m in SURE.finditer(data, max(0, low - 1), cut) if m.start() >= low]
            if found or low == least:
                return found[-1] if found else least
            width *= 4

    @staticmethod
    def _after(data: bytes, cut: int, end: int) -> int | None:
        """The first sure boundary after ``cut`` and before the next cut; None if there is none."""
        m = SURE.search(data, cut + 1, end)
        return m.start() if m else end if end == len(data) else None

    def encode(self, text: str) -> np.ndarray:
        parts = self.split_special.split(text) if self.split_special else [text]
        out = [np.array([self.special[p]], np.uint32) if i % 2 else self._plain(p.encode())
               for i, p in enumerate(parts) if p]
        return np.concatenate(out) if out else np.zeros(0, np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


_CODERS: dict[str, ChunkedBpe] = {}


def encode_and_decode(docs: DataFrame, definition: str, text_column: str = "text") -> DataFrame:
    """Add ``ids`` (array of token ids) and ``decoded`` (their text) to every row of ``docs``.

    Whole texts are encoded; a null text counts as empty and gives no ids.
    Repeated rows stay. Columns of ``docs`` named ``ids`` or ``decoded`` are
    replaced.
    """
    key = hashlib.sha1(definition.encode()).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    docs = docs.drop("ids", "decoded")
    place = docs.columns.index(text_column)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _CODERS:
            _CODERS[key] = ChunkedBpe(shared.value)
        coder = _CODERS[key]
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                ids = [coder.encode(t or "") for t in batch.column(place).to_pylist()]
                ends = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
                flat = np.concatenate(ids).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                     pa.array([coder.decode(x) for x in ids], pa.string())],
                    names=[*batch.schema.names, "ids", "decoded"])

    return docs.mapInArrow(coded, with_fields(docs, "ids array<int>, decoded string"))


def digests(coded: DataFrame, keep: list[str]) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every row."""
    rows = coded.select(*keep, F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"), "ids")
    others = rows.columns[:-1]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.asarray(x.values).astype("<u4") for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(map(len, ids), pa.int64()),
                 pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in ids], pa.string())],
                names=[*others, "n_tokens", "ids_sha256"])

    schema = with_fields(rows.drop("ids"), "n_tokens long, ids_sha256 string")
    return rows.mapInArrow(hashed, schema).select(*keep, "n_tokens", "ids_sha256", "decoded_sha256")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode its ids, and report both by length and digest."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return digests(encode_and_decode(docs, tokenizer_file("byte_bpe_50k.json")), ["doc_id"])
