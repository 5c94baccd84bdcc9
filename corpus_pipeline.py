"""Prepare a document corpus for language-model training, stage by stage.

Each stage takes (spark, docs, data_dir) and works on all rows its predecessor
kept. Its result is written as Parquet and read back before the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.llm.bpe_chunks import encode_and_decode
from zonepulse.llm.decontaminate import remove_contaminated
from zonepulse.llm.jaccard_join import similar_groups
from zonepulse.llm.quality_outliers import judge_quality
from zonepulse.llm.secret_scan import find_secrets, redact
from zonepulse.llm.tables import corpus_table, staged, tokenizer_file


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, each row by its own verdict."""
    return judge_quality(docs.withColumn("row", F.struct(*docs.columns)), "row").where("kept").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: one with the smallest id, or any if none has an id.

    Ids may repeat or be null, so rows are numbered and written first.
    """
    rows = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-texts")
    groups = similar_groups(rows, "_row").join(rows.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark text."""
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    return remove_contaminated(rows, corpus_table(spark, data_dir, "benchmark")).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets inside texts by their kind; ``n_chars`` follows the new text."""
    rows = docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))
    clean = redact(find_secrets(rows)).select("row.*", "text")
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts as token ids for training."""
    coded = encode_and_decode(docs, tokenizer_file("byte_bpe_50k.json"))
    return coded.select("doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scan", redact_secrets),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
