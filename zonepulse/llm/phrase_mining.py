"""Frequent phrases and how tightly their words belong together.

A sample proposes frequent phrases. A pass over all texts then counts the
proposals and their negative border, the phrases whose parts were all proposed, so
every count is exact. Where a phrase of the border turns out frequent, longer
phrases may be missing: further passes count what it brings in, until nothing new
is frequent. The result doesn't depend on the sample.

What was proposed is kept as one bit per hash in a table of fixed size. A full table
only lets more phrases be counted, so the result stays exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonepulse.llm.tables import corpus_table, staged
from zonepulse.llm.words import hash_words, split_words, text_bytes, window_hashes

BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Lower-cases A-Z; breaks and tabs become spaces.
_WORDS = bytes(32 if c == 9 or c in BREAKS else c + 32 if 65 <= c <= 90 else c for c in range(256))
_IS_BREAK = np.isin(np.arange(256), list(BREAKS))


def _pieces(texts: pa.Array) -> np.ndarray:
    """Number of the piece that each word of ``texts`` lies in."""
    offsets, raw = text_bytes(texts)
    word = np.frombuffer(raw.translate(_WORDS), np.uint8) != 32
    first = word.copy()
    first[1:] &= ~word[:-1]
    starts = offsets[:-1][np.diff(offsets) > 0]
    first[starts] = word[starts]
    at = np.flatnonzero(first)
    breaks = np.flatnonzero(_IS_BREAK[np.frombuffer(raw, np.uint8)])
    return np.searchsorted(breaks, at) + np.searchsorted(starts, at, side="right")


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


class Proposed:
    """Phrases proposed so far, as a table of ``2 ** bits`` bits (at least 64)."""

    def __init__(self, bits: int, table: np.ndarray | None = None):
        self.bits = bits
        self.table = np.zeros(2 ** max(0, bits - 6), np.int64) if table is None else table

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at = _places(hashes, self.bits)
        return (self.table[at >> 6] >> (at & 63) & 1).astype(bool)

    def with_phrases(self, phrases: DataFrame) -> Proposed:
        """A new table that also holds ``phrases`` (lang, phrase); at most its own size reaches the driver."""
        bits = self.bits

        def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ends, codes, words = split_words(batch.column("phrase"), _WORDS)
                langs = hash_words(batch.column("lang"))
                hashes = hash_words(words)[codes]
                sizes = np.diff(ends)
                for size in np.unique(sizes):
                    first = ends[:-1][sizes == size]
                    runs = _phrase_hashes(hashes, np.repeat(langs, sizes), int(size))
                    at = np.unique(_places(runs[first], bits))
                    yield pa.RecordBatch.from_arrays([pa.array(at >> 6), pa.array(np.int64(1) << (at & 63))], names=["place", "bit"])

        found = phrases.select("lang", "phrase").mapInArrow(hashed, "place long, bit long").groupBy("place").agg(F.bit_or("bit").alias("bit")).toArrow()
        table = self.table.copy()
        table[found["place"].to_numpy()] |= found["bit"].to_numpy()
        return Proposed(bits, table)


def _phrase_hashes(words: np.ndarray, langs: np.ndarray, size: int) -> np.ndarray:
    """Hash of the phrase of ``size`` words that starts at each word."""
    found = window_hashes(words, size)
    return (found ^ langs[:len(found)] ^ np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)


def _slices(batch: pa.RecordBatch, column: str, most: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in parts of about ``most`` bytes of text, a longer text on its own."""
    offsets, _ = text_bytes(batch.column(column))
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def _count(texts: DataFrame, sizes: range, now=None, before=None) -> DataFrame:
    """Occurrences of each phrase with a number of words in ``sizes``, size 0 being all words of a language.

    With ``now``, only phrases whose parts one word shorter are proposed count;
    with ``before``, only those that weren't counted with that table yet. Every
    single word counts as proposed, since rare words spare few pairs.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _slices(whole, "text")):
            ends, codes, words = split_words(batch.column("text"), _WORDS)
            if not len(codes):
                continue
            pieces = _pieces(batch.column("text"))
            langs = batch.column("lang").dictionary_encode()
            names, spread = langs.dictionary.cast(pa.string()), np.repeat(np.asarray(langs.indices, np.int64), np.diff(ends))
            hashes, lang_hashes = hash_words(words)[codes], hash_words(names)[spread]
            ids, _ = pd.factorize(spread * len(words) + codes)
            for size in sizes:
                if not size:
                    yield _counts(names, 0, pa.array([""] * len(names)), np.bincount(spread, minlength=len(names)))
                    continue
                at = np.arange(len(codes) - size + 1)
                at = at[pieces[at] == pieces[at + size - 1]]
                if size > 2 and now is not None:
                    parts = _phrase_hashes(hashes, lang_hashes, size - 1)
                    fits = now.value.holds(parts)
                    fits = fits[at] & fits[at + 1]
                    if before is not None:
                        old = before.value.holds(parts)
                        fits &= ~(old[at] & old[at + 1])
                    at = at[fits]
                if not len(at):
                    continue
                runs = ids[at]
                for k in range(1, size):
                    runs, _ = pd.factorize(runs * len(ids) + ids[at + k])
                n = np.bincount(runs)
                first = np.empty(len(n), np.int64)
                first[runs[::-1]] = at[::-1]
                parts = [words.take(pa.array(codes[first + k])) for k in range(size)]
                phrases = pc.binary_join_element_wise(*parts, pa.scalar(" ", parts[0].type)) if size > 1 else parts[0]
                yield _counts(names.take(pa.array(spread[first])), size, phrases, n)

    return texts.mapInArrow(counted, "lang string, size int, phrase string, n long").groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))


def _counts(langs: pa.Array, size: int, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([langs, pa.array(np.full(len(n), size, np.int32)), phrases.cast(pa.string()), pa.array(n, pa.int64())],
                                      names=["lang", "size", "phrase", "n"])


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10, sample: float = 0.125, bits: int = 26) -> DataFrame:
    """Rows (lang, size, phrase, n) of all phrases of up to ``longest`` words that occur ``least`` times in a language.

    ``docs`` has ``text`` (null: empty) and ``lang`` (null: ``und``); other columns
    are ignored. A-Z are lower-cased, phrases lie within a piece between breaks
    (``.,;:!?`` and line ends), and overlapping occurrences count. Size 0 has the
    number of words of each language, however few.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    context = docs.sparkSession.sparkContext
    seen = _count(texts.sample(sample, seed=7), range(2, longest))
    proposed = Proposed(bits).with_phrases(seen.where(F.col("n") >= max(2, round(least * sample))))
    found, before = [], None
    while True:
        now = context.broadcast(proposed)
        found.append(staged(_count(texts, range(3 if before else 0, longest + 1), now, before).where((F.col("n") >= least) | (F.col("size") == 0)), "phrases"))
        grown = proposed.with_phrases(found[-1].where(F.col("size").between(2, longest - 1)))
        if np.array_equal(grown.table, proposed.table):
            return reduce(DataFrame.union, found)
        before, proposed = now, grown


def collocations(docs: DataFrame, top: int = 2000, longest: int = 3, least: int = 10) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together most exclusively.

    A phrase that occurs ``a`` times is cut in two parts with ``l`` and ``r``
    occurrences; its score is floor(1000000 a a / (l r)) at the cut where that is
    lowest, the first of equal ones. Phrases that lie in a longer phrase with at
    least half as many occurrences are left out. ``n`` is the number of words of
    the language. Ties go by ``a``, then by phrase.
    """
    counts = frequent_phrases(docs, longest, least)
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    joined = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    parts = lambda k: F.when(F.col("size") > k, F.transform(F.sequence(F.lit(1), F.col("size") - k + 1), lambda i: joined(i, k))).otherwise(F.array())

    inside = phrases.where("size > 2").select("lang", "a", F.explode(F.flatten(F.array(*[parts(k) for k in range(2, longest)]))).alias("phrase")) \
        if longest > 2 else None
    kept = phrases
    if inside is not None:
        longer = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
        kept = phrases.join(longer, ["lang", "phrase"], "left").where("longer IS NULL OR 100 * longer < 50 * a")

    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    part = lambda name, n: counts.where("size > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    wide = lambda c: f"cast({c} as decimal(19, 0))"
    score = F.expr(f"(1000000 * {wide('a')} * {wide('a')}) div ({wide('l')} * {wide('r')})")
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    rank = lambda *groups: F.row_number().over(Window.partitionBy("lang", *groups).orderBy(*order)).cast("long")
    # First within parts of a language, so that no task ranks all phrases of a large one.
    leading = best.withColumn("rank", rank(F.pmod(F.xxhash64("phrase"), F.lit(256)))).where(F.col("rank") <= top)
    ranked = leading.withColumn("rank", rank()).where(F.col("rank") <= top)
    words = counts.where("size = 0").select("lang", "n")
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 tightest phrases of each language of the documents."""
    return collocations(corpus_table(spark, data_dir, "documents"))
