"""Seeded per-group row caps and even time thinning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cap_rows_per_group(df: DataFrame, group: str, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``n`` seeded-random rows of each group larger than ``n``; all
    rows of smaller groups.

    The random key is a seeded hash of the row, so the choice does not depend
    on how the input is partitioned (identical rows tie, and either copy
    gives the same output). Rows are counted by ranges of the key: those in
    ranges below the cut are kept where they are, and only the range that
    holds the cut is put in order.
    """
    columns = df.columns
    keyed = df.withColumn("_key", F.xxhash64(F.lit(seed), *columns)).withColumn("_range", F.shiftright("_key", 52))
    before = F.sum("_rows").over(Window.partitionBy(group).orderBy("_range")) - F.col("_rows")
    cuts = (keyed.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_rows")).withColumn("_left", n - before)
            .where(F.col("_left") > 0).groupBy(F.col(group).alias("_group"))
            .agg(F.max("_range").alias("_cut"), F.min("_left").alias("_left")))
    placed = keyed.join(cuts, F.col(group).eqNullSafe(F.col("_group")))
    in_order = Window.partitionBy(group).orderBy("_key", *[F.col(c).asc_nulls_first() for c in columns])
    at_cut = (placed.where(F.col("_range") == F.col("_cut")).withColumn("_rank", F.row_number().over(in_order))
              .where(F.col("_rank") <= F.col("_left")))
    return placed.where(F.col("_range") < F.col("_cut")).select(columns).unionByName(at_cut.select(columns))
