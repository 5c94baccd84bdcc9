"""Language identification with naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.llm.tables import corpus_table, fold, with_fields

BITS = 16
ORDERS = (1, 2, 3)
UNDETERMINED = "und"

_FACTORS = np.random.default_rng(3).integers(1, 2**63, 8, dtype=np.uint64) | np.uint64(1)


def _letter_table() -> np.ndarray:
    """For each code point: its lower-case letter, or a space for anything else."""
    table = np.full(0x110000, 32, np.uint32)
    for c in range(0x110000):
        if chr(c).isalpha():
            lower = chr(c).lower()
            table[c] = ord(lower) if len(lower) == 1 else c
    return table


_TABLE: list[np.ndarray] = []


def gram_buckets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts: (n-gram bucket, text number, has a letter by text).

    Runs of other characters than letters count as one space.
    """
    if not _TABLE:
        _TABLE.append(_letter_table())
    texts = [f" {t or ''} " for t in texts]
    points = _TABLE[0][np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)]
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    keep = np.ones(len(points), bool)
    keep[1:] = (points[1:] != 32) | (points[:-1] != 32) | (owner[1:] != owner[:-1])
    points, owner = points[keep].astype(np.uint64), owner[keep]
    buckets, owners = [], []
    for n in ORDERS:
        m = max(0, len(points) - n + 1)
        h = np.full(m, n, np.uint64)
        for i in range(n):
            h += points[i:i + m] * _FACTORS[i]
        h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)
        inside = owner[:m] == owner[n - 1:n - 1 + m]
        if n == 1:
            inside &= points[:m] != 32
        buckets.append(h[inside].astype(np.int64))
        owners.append(owner[:m][inside])
    letters = np.bincount(owner[points != 32], minlength=len(texts)) > 0
    return np.concatenate(buckets), np.concatenate(owners), letters


class NaiveBayes:
    """Log-probabilities of n-gram buckets, a row for each language."""

    def __init__(self, languages: list[str], log_prob: np.ndarray):
        self.languages, self.log_prob = languages, log_prob

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Most likely language of each text and its posterior probability."""
        buckets, owner, letters = gram_buckets(texts)
        counts = np.bincount(owner << BITS | buckets, minlength=1)
        cells = np.flatnonzero(counts)
        owner, buckets, counts = cells >> BITS, cells & (2**BITS - 1), counts[cells]
        score = np.zeros((len(texts), len(self.languages)))
        for j in range(len(self.languages)):
            score[:, j] = np.bincount(owner, counts * self.log_prob[j, buckets], len(texts))
        best = score.argmax(1)
        posterior = 1 / np.exp(score - score.max(1, keepdims=True)).sum(1)
        names = [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, letters)]
        return names, np.where(letters, posterior, 0.0)


def fit(labelled: DataFrame, max_rows: int = 20_000, text_column: str = "text",
        label_column: str = "lang", id_column: str = "doc_id", smoothing: float = 0.1) -> NaiveBayes:
    """Learn n-gram probabilities from rows with a language.

    About ``max_rows`` rows are used, shared evenly between the languages and
    chosen by a hash of the id; smaller languages are used whole. The driver
    receives one count for each language and n-gram bucket that occurs, at
    most 65,536 a language. Languages count as equally likely beforehand.
    """
    labelled = labelled.where(F.col(label_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(label_column).alias("label"))
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if not sizes:
        return NaiveBayes([UNDETERMINED], np.zeros((1, 2**BITS)))
    share = max_rows / len(sizes)
    cut = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, share / n))])
    chosen = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.element_at(cut, F.col("label")) * 1_000_000)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 200):
                batch = whole.slice(at, 200)
                names, place = np.unique(np.array(batch.column("label").to_pylist(), dtype=object), return_inverse=True)
                buckets, owner, _ = gram_buckets(batch.column("text").to_pylist())
                counts = np.bincount(place[owner] << BITS | buckets)
                cells = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([names[i] for i in cells >> BITS], pa.string()), pa.array(cells & (2**BITS - 1)),
                     pa.array(counts[cells])], names=["label", "bucket", "n"])

    counts = (chosen.mapInArrow(counted, "label string, bucket long, n long")
              .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(sizes)
    table = np.full((2**BITS, len(languages)), smoothing)
    table[counts["bucket"], counts["label"].map({k: i for i, k in enumerate(languages)})] += counts["n"]
    return NaiveBayes(languages, np.ascontiguousarray(np.log(table / table.sum(0)).T))


def predict_language(docs: DataFrame, model: NaiveBayes, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``docs``, from its whole text alone.

    A text that is null or has no letter gets ``und`` with score 0. Columns
    of these names in ``docs`` are replaced; repeated rows stay. The broadcast
    matrix has a row of 65,536 numbers for each language.
    """
    docs = docs.drop("lang_pred", "score")
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_column)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 32):
                batch = whole.slice(at, 32)
                names, scores = shared.value.predict(batch.column(place).to_pylist())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names), pa.array(scores)],
                                                 names=[*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(predicted, with_fields(docs, "lang_pred string, score double"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model learned outside fold 2 of 4."""
    docs = corpus_table(spark, data_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    model = fit(docs.where(~held_out))
    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    return predict_language(rows, model).select("doc_id", "held_out", "lang_pred", "score")
