"""Stored predictions: canonical stacking, per-panel resolution and pressure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.columns import canonical_model, is_horizon_model, pressure_label, safe_ratio


def union_predictions(*tables: DataFrame) -> DataFrame:
    """Stack prediction tables with canonical model names.

    ``actual`` / ``predicted`` are ``y_true`` / ``y_pred``; ``horizon_model``
    marks multi-step forecasters.
    """
    out = None
    for t in tables:
        s = t.select("timestamp", "zone_id",
                     canonical_model("model_name").alias("model"), "model_name", "scenario",
                     is_horizon_model("model_name").alias("horizon_model"),
                     F.col("y_true").cast("double").alias("actual"),
                     F.col("y_pred").cast("double").alias("predicted"))
        out = s if out is None else out.unionByName(s, allowMissingColumns=True)
    return out


def stored_prediction(preds: DataFrame, model: str) -> DataFrame:
    """Mean non-null prediction of one canonical model per (timestamp, zone)."""
    return (preds.where(F.col("model") == F.lit(model))
            .groupBy("timestamp", "zone_id").agg(F.avg("predicted").alias("stored")))


def resolve_predictions(features: DataFrame, preds: DataFrame, model: str = "XGBoost",
                        fallback: bool = True) -> DataFrame:
    """Attach one model's prediction to each panel row with its source.

    ``features`` holds zone_id, timestamp, pickup_count and
    target_pickup_count_next_hour. With fallback, a missing prediction is
    replaced by the target, else by the current count (labelled).
    """
    stored = stored_prediction(preds, model)
    j = features.join(stored, ["timestamp", "zone_id"], "left")
    target = F.col("target_pickup_count_next_hour")
    if fallback:
        pred = F.coalesce(F.col("stored"), target.cast("double"), F.col("pickup_count").cast("double"))
        source = (F.when(F.col("stored").isNotNull(), F.lit("model_prediction"))
                  .when(target.isNotNull(), F.lit("target_fallback"))
                  .when(F.col("pickup_count").isNotNull(), F.lit("pickup_proxy"))
                  .otherwise(F.lit("unavailable")))
    else:
        pred = F.col("stored")
        source = F.when(F.col("stored").isNotNull(), F.lit("model_prediction")).otherwise(F.lit("unavailable"))
    return j.withColumns({"target": target, "pred": pred, "source": source}).drop("stored")


def add_pressure(resolved: DataFrame, floor: float | None = None) -> DataFrame:
    """ratio = pred / roll24 (guarded) and its label."""
    roll = F.col("pickup_count_roll_mean_24")
    return resolved.withColumns({
        "roll24": roll,
        "ratio": safe_ratio("pred", roll, floor),
    }).withColumn("label", pressure_label("ratio"))


def rank_next_hour(forecasts: DataFrame, model: str) -> DataFrame:
    """Zones by the pressure expected in the hour after ``timestamp``: the forecast over ``baseline``,
    the zone's mean of the last 24 hours. There is one row per zone."""
    by_pressure = Window.partitionBy("target_timestamp").orderBy(F.col("ratio").desc_nulls_last(), "zone_id")
    return forecasts.select(
        "zone_id", F.timestamp_add("HOUR", F.lit(1), "timestamp").alias("target_timestamp"), F.lit(model).alias("model_name"),
        F.col("prediction").alias("forecast"), "baseline", safe_ratio("prediction", "baseline").alias("ratio")).withColumns({
            "label": pressure_label("ratio"), "rank": F.row_number().over(by_pressure).cast("int")})
