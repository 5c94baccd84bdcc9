"""Leaderboards and comparisons over stored-prediction metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.columns import SEQUENCE_MODELS


def leaderboard(metrics: DataFrame) -> DataFrame:
    """Rank (model, scenario) rows by rmse, mae, model, scenario (NULL last),
    overall and within family. The metrics table has one row per model and
    scenario, so the global ordering is over a handful of rows."""
    fam = F.when(F.col("model").isin(SEQUENCE_MODELS), F.lit("sequence")).otherwise(F.lit("tabular"))
    order = [F.col("rmse").asc_nulls_last(), F.col("mae").asc_nulls_last(), F.col("model").asc_nulls_last(),
             F.col("scenario").asc_nulls_last()]
    m = metrics.withColumn("family", fam)
    m = m.withColumn("rank_overall", F.row_number().over(Window.orderBy(*order)).cast("int"))
    m = m.withColumn("rank_in_family", F.row_number().over(Window.partitionBy("family").orderBy(*order)).cast("int"))
    return m.select("model", "scenario", "family", "rmse", "mae", "rank_overall", "rank_in_family",
                    (F.col("rank_overall") == 1).alias("best"))


def context_sensitivity(preds: DataFrame, top_n: int = 20) -> DataFrame:
    """Mean contextual-minus-base prediction per zone over matched pairs."""
    p = preds.where(F.col("predicted").isNotNull() & F.col("scenario").isin("base", "contextual"))
    side = p.groupBy("timestamp", "zone_id", "model").agg(
        F.avg(F.when(F.col("scenario") == "base", F.col("predicted"))).alias("_b"),
        F.avg(F.when(F.col("scenario") == "contextual", F.col("predicted"))).alias("_c"))
    pairs = side.where(F.col("_b").isNotNull() & F.col("_c").isNotNull())
    per_zone = pairs.groupBy("zone_id").agg(F.avg(F.col("_c") - F.col("_b")).alias("mean_diff"),
                                            F.count(F.lit(1)).alias("pairs"))
    return per_zone.orderBy(F.col("mean_diff").desc(), F.col("zone_id")).limit(top_n)
