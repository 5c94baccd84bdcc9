"""Reading corpus tables and staging intermediate results."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonepulse.session import staging_root


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a corpus folder, stored as ``<name>.parquet`` (file or folder)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its running tasks.
    """
    path = f"{staging_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Free the disk space of shuffles whose results are written.

    Spark removes the files of a shuffle once the driver's garbage collector
    finds it unused, which may otherwise happen long after.
    """
    spark._jvm.java.lang.System.gc()


def fold(id_column: str, folds: int):
    """Stable fold number of a row: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer definition in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def with_fields(df: DataFrame, added: str) -> StructType:
    """Schema of ``df`` with the columns of the schema string ``added`` behind its own."""
    return StructType([*df.schema.fields, *StructType.fromDDL(added).fields])
