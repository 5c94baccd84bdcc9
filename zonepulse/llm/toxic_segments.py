"""Toxic passages as maximum-scoring segments of word log-odds.

Each word scores its log-odds of toxic against other text, with a Dirichlet
prior that follows the words' overall frequency. A linear scan finds all
maximal segments of positive total score, and the extreme-value law of such
segments in ordinary text turns their totals into one score for the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.llm.tables import corpus_table, fold, staged, with_fields
from zonepulse.llm.words import ALPHANUMERIC, hash_words, split_words


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (start, end, total), in one pass over ``scores``.

    A segment is maximal when no longer one around it scores more and no part
    of it can be split off with a higher total.
    """
    positive = np.flatnonzero(scores > 0)
    if not len(positive):
        return []
    total = np.concatenate(([0.0], np.cumsum(scores)))
    # Each with the number of the last one before it that starts at a lower total: only these need a look.
    found: list[tuple[int, int, float, float, int]] = []
    for i in positive.tolist():
        start, end, left, right = i, i + 1, float(total[i]), float(total[i + 1])
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= left:
                j = found[j][4]
            if j < 0 or found[j][3] >= right:
                break
            start, _, left, _, before = found[j]
            del found[j:]
            j = before
        found.append((start, end, left, right, j))
    return [(a, b, r - l) for a, b, l, r, _ in found]


class WordScores:
    """Scores of the telling words, and the extreme-value law of ordinary text.

    ``rate`` solves sum(p * exp(rate * score)) = 1 over the words of ordinary
    text, so a text of n words has a segment of total s or more with a chance
    of about n * exp(-rate * s).
    """

    def __init__(self, hashes: np.ndarray, scores: np.ndarray, shares: np.ndarray, other: float):
        order = np.argsort(hashes)
        self.hashes, self.scores, self.other = hashes[order], scores[order], other
        values, shares = np.append(scores, other), np.append(shares, max(0.0, 1 - shares.sum()))
        low, high = 1e-6, 20.0
        for _ in range(60):
            mid = (low + high) / 2
            low, high = (low, mid) if shares @ np.exp(np.minimum(mid * values, 600)) > 1 else (mid, high)
        self.rate = low

    def of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ends of each text's words with a leading 0, scores of all words)."""
        ends, codes, words = split_words(texts, ALPHANUMERIC)
        hashes = hash_words(words)
        if not len(self.hashes):
            return ends, np.full(len(codes), self.other)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return ends, np.where(self.hashes[at] == hashes, self.scores[at], self.other)[codes]

    def surprise(self, scores: np.ndarray) -> tuple[float, list[tuple[int, int, float]]]:
        """Total surprise of a text's significant segments, with these segments.

        Without one, the best segment or the text's length sets a value below 0.
        """
        bar = float(np.log(len(scores) + 1))
        found = [(a, b, self.rate * s - bar) for a, b, s in maximal_segments(scores)]
        significant = [x for x in found if x[2] > 0]
        return sum(x[2] for x in significant) or max((x[2] for x in found), default=-bar), significant


class ToxicityModel:
    """Word scores with the scale that turns a text's surprise into a probability."""

    def __init__(self, words: WordScores, slope: float, shift: float):
        self.words, self.slope, self.shift = words, slope, shift


def fit(labelled: DataFrame, max_rows: int = 20_000, prior: float = 0.001, test_prior: float = 0.1,
        least: float = 3.0, drift: float = 0.5, max_words: int = 200_000) -> ToxicityModel:
    """Learn from rows (id, text, toxic), at most about ``max_rows`` chosen by a hash of the id.

    A word counts once a text. Priors are shares of all counts and follow the
    words' overall frequency. With ``test_prior``, a word's log-odds must
    differ from 0 by ``least`` standard errors; it then scores its log-odds
    under ``prior``, less ``drift``. All other words score ``-drift``.
    ``max_words`` bounds the word list that the driver and the tasks hold; the
    surest words come first. Without labels of both kinds nothing is toxic.
    """
    total = labelled.count()
    chosen = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < max_rows / max(1, total) * 1_000_000)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, codes, words = split_words(batch.column("text"), ALPHANUMERIC)
            owner = np.repeat(np.arange(len(batch)), np.diff(ends))
            seen = np.unique(codes * len(batch) + owner)
            toxic = np.asarray(batch.column("toxic"))[seen % len(batch)] == 1
            n = [np.bincount(seen[side] // len(batch), minlength=len(words)) for side in (toxic, ~toxic)]
            yield pa.RecordBatch.from_arrays([pa.array(hash_words(words).view(np.int64)), *map(pa.array, n)],
                                             names=["word", "toxic", "other"])

    counts = staged(chosen.mapInArrow(counted, "word long, toxic long, other long").groupBy("word")
                    .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")), "word-counts")
    sums = counts.agg(F.sum("toxic"), F.sum("other")).first()
    toxic_all, other_all = float(sums[0] or 0), float(sums[1] or 0)
    if not toxic_all or not other_all:
        return ToxicityModel(WordScores(np.zeros(0, np.uint64), np.zeros(0), np.zeros(0), -drift), 0.0, -30.0)

    def smoothed(share: float):
        extra = share * (F.col("toxic") + F.col("other"))
        inside, outside = F.col("toxic") + extra, F.col("other") + extra
        all_extra = share * (toxic_all + other_all)
        odds = F.log(inside / (toxic_all + all_extra - inside)) - F.log(outside / (other_all + all_extra - outside))
        return odds, odds / F.sqrt(1 / inside + 1 / outside), outside / (other_all + all_extra)

    odds, _, frequency = smoothed(prior)
    best = (counts.select("word", odds.alias("odds"), frequency.alias("share"), smoothed(test_prior)[1].alias("z"))
            .where(F.abs("z") >= least).orderBy(F.abs("z").desc(), "word").limit(max_words).toPandas())
    words = WordScores(best["word"].to_numpy(np.int64).view(np.uint64), best["odds"].to_numpy(float) - drift,
                       best["share"].to_numpy(float), -drift)
    sample = find_segments(chosen, words).select("surprise", "toxic").toPandas()
    return ToxicityModel(words, *_logistic(sample["surprise"].to_numpy(), (sample["toxic"] == 1).to_numpy()))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a one-variable logistic regression, slightly damped."""
    centre, spread = x.mean(), x.std() or 1.0
    design, beta = np.column_stack(((x - centre) / spread, np.ones(len(x)))), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (p - y) + 1e-2 * beta
        beta -= np.linalg.solve((design.T * (p * (1 - p) + 1e-9)) @ design + 1e-2 * np.eye(2), slope)
    return float(beta[0] / spread), float(beta[1] - beta[0] * centre / spread)


def find_segments(docs: DataFrame, words: WordScores, text_column: str = "text") -> DataFrame:
    """Add ``segments``, each text's significant word spans, and ``surprise``, their total."""
    docs = docs.drop("surprise", "segments")
    shared, place = docs.sparkSession.sparkContext.broadcast(words), docs.columns.index(text_column)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("surprise", pa.float64())]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, scores = shared.value.of_texts(batch.column(place))
            found = [shared.value.surprise(scores[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            segments = [[{"start": a, "end": b, "surprise": s} for a, b, s in x[1]] for x in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x[0] for x in found], pa.float64()), pa.array(segments, kind)],
                names=[*batch.schema.names, "surprise", "segments"])

    added = "surprise double, segments array<struct<start:int,end:int,surprise:double>>"
    return docs.mapInArrow(scored, with_fields(docs, added))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1), ``surprise`` and ``segments`` to every row.

    The whole text counts; null and empty texts have no segment and a low
    score. Columns of these names are replaced; repeated rows stay.
    """
    found = find_segments(docs.drop("score"), model.words, text_column)
    return found.withColumn("score", 1 / (1 + F.exp(-(F.lit(model.slope) * F.col("surprise") + model.shift))))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model learned outside fold 0 of 5."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = corpus_table(spark, data_dir, "labels").select("doc_id", "toxic")
    held_out = fold("doc_id", 5) == 0
    labels = labels.where(~held_out & F.col("toxic").isNotNull())
    model = fit(docs.join(labels, "doc_id").select(F.col("doc_id").alias("id"), "text", "toxic"))
    scored = score_toxicity(docs.withColumn("held_out", held_out), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
