"""Benchmark passages inside training documents, found with suffix arrays.

The words of each shard of documents are put into a suffix array; every suffix
of every benchmark text is looked up in it by binary search. Suffixes are
sorted by as many words as a window has; longer verbatim matches are runs of
neighbouring windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.llm.tables import corpus_table, with_fields
from zonepulse.llm.words import ALPHANUMERIC, hash_words, split_words

WINDOW = 10


class SuffixArray:
    """Suffixes of a word sequence, sorted by their first ``WINDOW`` words.

    ``words`` are positive numbers in order of their ``hashes``; 0 separates
    documents and matches nothing.
    """

    def __init__(self, words: np.ndarray, hashes: np.ndarray):
        self.hashes, self.levels, ranks = hashes, [], {1: words}
        for first, then in ((1, 1), (2, 2), (4, 4), (8, 2)):
            ahead = np.zeros_like(words)
            ahead[:len(words) - first] = ranks[then][first:]
            keys, rank = np.unique(ranks[first] << 32 | ahead, return_inverse=True)
            ranks[first + then] = rank.astype(np.int64)
            self.levels.append((first, then, keys))
        self.ranks = ranks
        self.suffixes = np.argsort(ranks[WINDOW], kind="stable")
        self.sorted = ranks[WINDOW][self.suffixes]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers of hashes; -1 where the word does not occur."""
        if not len(self.hashes):
            return np.full(hashes.shape, -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at + 1, -1)

    def find_windows(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges in ``suffixes`` that start with each full window (one a row)."""
        known, n = {1: words}, words.shape[1]
        for first, then, keys in self.levels:
            a, b = known[first][:, :n - first - then + 1], known[then][:, first:n - then + 1]
            wanted = np.where((a < 0) | (b < 0), -1, a << 32 | b)
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            known[first + then] = np.where(keys[at] == wanted, at, -1)
        rank = known[WINDOW][:, 0]
        low, high = np.searchsorted(self.sorted, rank, "left"), np.searchsorted(self.sorted, rank, "right")
        return low, np.where(rank < 0, low, high)

    def find_short(self, words: np.ndarray) -> tuple[int, int]:
        """Range in ``suffixes`` that starts with fewer words than a window."""
        low, high = 0, len(self.suffixes)
        for i, word in enumerate(words):
            place = np.minimum(self.suffixes[low:high] + i, len(self.suffixes) - 1)
            column = self.ranks[1][place]
            low, high = low + int(np.searchsorted(column, word, "left")), low + int(np.searchsorted(column, word, "right"))
        return low, high


class TestTexts:
    """Windows of benchmark texts as word hashes; texts of fewer words are one window."""

    def __init__(self, items: list[str], texts: pa.Array):
        ends, codes, words = split_words(texts, ALPHANUMERIC)
        hashes = hash_words(words)[codes]
        self.items, self.short = items, []
        starts, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
            if b - a >= WINDOW:
                starts.append(np.arange(a, b - WINDOW + 1))
                owners.append(np.full(b - a - WINDOW + 1, i))
            elif b > a:
                self.short.append((i, hashes[a:b]))
        self.start, self.owner = np.concatenate(starts), np.concatenate(owners)
        self.windows = hashes[self.start[:, None] + np.arange(WINDOW)] if len(self.start) else np.zeros((0, WINDOW), np.uint64)

    def matches(self, array: SuffixArray) -> np.ndarray:
        """Maximal verbatim matches of whole windows as rows (start, end, text number)."""
        found = [np.zeros((0, 3), np.int64)]
        if len(self.windows):
            low, high = array.find_windows(array.numbers(self.windows))
            n = high - low
            query = np.repeat(np.arange(len(n)), n)
            place = array.suffixes[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
            shift = place - self.start[query]
            order = np.lexsort((place, shift, self.owner[query]))
            place, shift, owner = place[order], shift[order], self.owner[query][order]
            new = np.ones(len(place), bool)
            new[1:] = (owner[1:] != owner[:-1]) | (shift[1:] != shift[:-1]) | (place[1:] != place[:-1] + 1)
            first = np.flatnonzero(new)
            last = np.append(first, len(place))[1:] - 1
            found.append(np.column_stack((place[first], place[last] + WINDOW, owner[first])))
        for i, hashes in self.short:
            words = array.numbers(hashes)
            low, high = array.find_short(words) if (words > 0).all() else (0, 0)
            place = array.suffixes[low:high]
            found.append(np.column_stack((place, place + len(hashes), np.full(len(place), i))))
        return np.concatenate(found)


def find_matches(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", shard_docs: int = 2000,
                 block_chars: int = 20_000_000) -> DataFrame:
    """Add ``n_words``, ``n_hit`` and ``matches`` (item, start, end in words) to every row of ``docs``.

    ``benchmark`` has item_id and text. Words are runs of digits, letters and
    non-ASCII characters with A-Z in lower case. A word is hit inside any
    occurrence of a window of 10 consecutive words of an item, or of a whole
    shorter item. Null texts have no words and nulls among item ids are
    reported as ``null``. Benchmark texts go to the tasks in blocks of about
    ``block_chars`` characters, of which driver and tasks hold one at a time.
    Columns with the names of the new ones are replaced; repeated rows stay.
    """
    docs = docs.drop("n_words", "n_hit", "matches")
    spark, place = docs.sparkSession, docs.columns.index(text_column)
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = -(-size // block_chars) or 1
    blocks = []
    for i in range(n_blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == i).select(
            F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"), "text").toArrow()
        blocks.append(spark.sparkContext.broadcast(TestTexts(rows["item"].to_pylist(), rows["text"])))
    kind = pa.list_(pa.struct([("item", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), shard_docs):
                batch = whole.slice(at, shard_docs)
                ends, codes, words = split_words(batch.column(place), ALPHANUMERIC)
                hashes = hash_words(words)
                order = np.argsort(hashes)
                number = np.empty(len(order), np.int64)
                number[order] = np.arange(1, len(order) + 1)
                # One separator behind each document.
                starts = ends + np.arange(len(ends))
                sequence = np.zeros(starts[-1] + 1, np.int64)
                sequence[np.arange(len(codes)) + np.repeat(np.arange(len(batch)), np.diff(ends))] = number[codes]
                array = SuffixArray(sequence, hashes[order])
                marks, found = np.zeros(len(sequence) + 1, np.int64), [[] for _ in range(len(batch))]
                for block in blocks:
                    matches = block.value.matches(array)
                    np.add.at(marks, matches[:, 0], 1)
                    np.add.at(marks, matches[:, 1], -1)
                    owner = np.searchsorted(starts, matches[:, 0], side="right") - 1
                    for d, (a, b, i) in zip(owner.tolist(), matches.tolist()):
                        found[d].append({"item": block.value.items[i], "start": a - starts[d], "end": b - starts[d]})
                    if len(blocks) > 1:
                        block.__dict__.pop("_value", None)
                hit = np.concatenate(([0], np.cumsum(np.cumsum(marks[:-1]) > 0)))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(np.diff(ends), pa.int64()),
                     pa.array(hit[starts[1:]] - hit[starts[:-1]], pa.int64()), pa.array(found, kind)],
                    names=[*batch.schema.names, "n_words", "n_hit", "matches"])

    return docs.mapInArrow(searched, with_fields(
        docs, "n_words long, n_hit long, matches array<struct<item:string,start:int,end:int>>"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, with their own columns."""
    return find_matches(docs, benchmark).where("n_hit = 0").select(*docs.columns)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit, and the items they come from."""
    found = find_matches(corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
                         corpus_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct("matches.item"))
    longest = F.coalesce(F.array_max(F.transform("matches", lambda m: m["end"] - m["start"])), F.lit(0))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), longest.alias("longest_match"))
