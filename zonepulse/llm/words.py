"""Vectorised word and shingle hashing of Arrow text columns."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_LOWER = {c: c + 32 for c in range(65, 91)}
_SPACE = (9, 10, 11, 12, 13, 32)

#: Lower-cases A-Z; words are runs of anything but ASCII white space.
SPACED = bytes(_LOWER.get(c, c) for c in range(256))
#: Lower-cases A-Z; words are runs of digits, letters a-z and non-ASCII characters.
ALPHANUMERIC = bytes(_LOWER.get(c, c) if c > 127 or chr(c).isalnum() else 32 for c in range(256))

_FACTORS = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, bytes]:
    """(start of each text and the end, UTF-8 bytes of all texts); null texts are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return offsets - offsets[0], data.slice(offsets[0], offsets[-1] - offsets[0]).to_pybytes() if data is not None else b""


def split_words(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of each text: (first word of each text and the end, word numbers, distinct words).

    ``table`` maps every byte before the split at ASCII white space. Null
    texts have no words.
    """
    offsets, raw = text_bytes(texts)
    mapped = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets.tobytes()), pa.py_buffer(raw.translate(table)))
    lists = pc.ascii_split_whitespace(mapped)
    words, ends = lists.flatten(), np.asarray(lists.offsets, dtype=np.int64)
    full = np.asarray(pc.greater(pc.binary_length(words), 0), dtype=bool)
    if not full.all():
        ends = np.concatenate(([0], np.cumsum(full)))[ends]
        words = words.filter(pa.array(full))
    coded = words.dictionary_encode()
    return ends - ends[0], np.asarray(coded.indices, dtype=np.int64), coded.dictionary


def hash_words(words: pa.Array) -> np.ndarray:
    """64-bit hash of each word, the same in every process."""
    return pd.util.hash_array(np.asarray(words.to_pylist(), dtype=object), categorize=False) if len(words) \
        else np.zeros(0, np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit sums over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def window_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` consecutive words, by its first word."""
    n = max(0, len(hashes) - k + 1)
    total = np.zeros(n, np.uint64)
    for i in range(k):
        total += hashes[i:i + n] * _FACTORS[i]
    return mixed(total)


def shingle_sets(texts: pa.Array, k: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``k``-word shingles.

    A text with fewer words has its whole word sequence as one shingle; a
    text without words has none.
    """
    ends, codes, words = split_words(texts, SPACED)
    hashes = hash_words(words)[codes]
    windows = window_hashes(hashes, k)
    out = []
    for a, b in zip(ends[:-1], ends[1:]):
        if b - a >= k:
            out.append(np.unique(windows[a:b - k + 1]))
        elif b > a:
            short = window_hashes(hashes[a:b], int(b - a)) ^ np.uint64(b - a)
            out.append(short)
        else:
            out.append(np.zeros(0, np.uint64))
    return out
