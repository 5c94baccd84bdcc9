"""Distinct rows and how often each occurs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.session import ensure_checkpoint_dir

# Most row hashes that every executor gets a copy of (about 100 MB).
HASH_BROADCAST_LIMIT = 4_000_000


def distinct_rows(rows: DataFrame, copies: str = "copies", most: int = HASH_BROADCAST_LIMIT) -> DataFrame:
    """Each distinct row once, with the number of its copies.

    Only hashes of the rows are grouped and shuffled at first. A row whose hash
    occurs once has no copy and stays where it was read; the others are grouped
    by all their columns. Both groupings combine on the map side, so a row
    repeated millions of times never reaches one task as millions of rows. With
    more than ``most`` hashes that occur again, all rows are grouped at once.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    columns, count = rows.columns, F.count(F.lit(1)).alias(copies)
    hashed = rows.withColumn("_row_hash", F.xxhash64(*columns))
    again = hashed.groupBy("_row_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_row_hash").checkpoint()
    if again.count() > most:
        return rows.groupBy(*columns).agg(count)
    once = hashed.join(F.broadcast(again), "_row_hash", "left_anti").select(*columns, F.lit(1).cast("long").alias(copies))
    return once.union(hashed.join(F.broadcast(again), "_row_hash", "left_semi").groupBy(*columns).agg(count))
