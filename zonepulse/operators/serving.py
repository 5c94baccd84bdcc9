"""Serving views over the per-zone-hour serving frame and stored predictions:
snapshots, trends, one-zone history, prediction listings and comparisons.

Trailing windows are bounded by a literal computed from the latest hour, so
the time filter reaches the Parquet scan of the staged serving table.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.columns import HIGH_PRESSURE


def latest_hour(df: DataFrame, col: str = "timestamp"):
    return df.agg(F.max(col)).first()[0]


def snapshot_hour(serving: DataFrame, hour: datetime | None):
    """``hour`` when the panel has it, else the latest panel hour."""
    if hour is not None:
        hit = serving.where(F.col("timestamp") == F.lit(hour).cast("timestamp_ntz")).limit(1).count()
        if hit:
            return hour
    return latest_hour(serving)


def window_start(latest, hours: int):
    return None if latest is None else latest - timedelta(hours=hours)


def pressure_snapshot(serving: DataFrame, hour=None, borough: str | None = None,
                      limit: int | None = None) -> DataFrame:
    """All zones at one hour ranked by ratio (descending, NULL last, then id)."""
    h = snapshot_hour(serving, hour)
    rows = serving.where(F.col("timestamp") == F.lit(h).cast("timestamp_ntz"))
    if borough is not None:
        rows = rows.where(F.lower(F.trim(F.col("borough"))) == borough.strip().lower())
    # One hour holds one row per zone, so this ordering is bounded by the
    # zone catalogue.
    w = Window.partitionBy("timestamp").orderBy(F.col("ratio").desc_nulls_last(), F.col("zone_id"))
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int"))
    if limit is not None:
        ranked = ranked.where(F.col("rank") <= limit)
    return ranked.select("rank", "zone_id", "zone_name", "borough", "timestamp", "pred", "source",
                         "ratio", "label")


def _mode(col: str):
    """Most frequent non-null value; ties broken alphabetically."""
    return F.mode(F.col(col), deterministic=True)


def snapshot_summary(snapshot: DataFrame, serving: DataFrame, hour: datetime | None) -> DataFrame:
    """One-row summary of a snapshot (after its filter and limit)."""
    ctx_cols = ["zone_id", "timestamp", "incident_flag", "zone_incident_count", "weather_category",
                "temperature", "precipitation"]
    j = snapshot.join(serving.select(*ctx_cols), ["zone_id", "timestamp"], "left")
    by_boro = (j.where(F.col("borough").isNotNull()).groupBy("borough").agg(F.sum("pred").alias("_s")))
    top = by_boro.orderBy(F.col("_s").desc_nulls_last(), F.col("borough")).limit(1).select(
        F.col("borough").alias("top_borough"))
    main = j.agg(F.sum("pred").alias("total_pred"),
                 F.count_if(F.col("ratio") >= HIGH_PRESSURE).alias("high_pressure_zones"),
                 F.count_if((F.col("incident_flag") == 1) | (F.col("zone_incident_count") > 0))
                 .alias("incident_rows"),
                 _mode("weather_category").alias("weather_mode"),
                 F.avg("temperature").alias("mean_temperature"),
                 F.avg("precipitation").alias("mean_precipitation"))
    src = serving.where(F.col("timestamp") == F.lit(hour).cast("timestamp_ntz")).agg(_mode("source").alias("source_mode"))
    one = F.lit(1)
    out = (main.withColumn("_one", one)
           .join(F.broadcast(src.withColumn("_one", one)), "_one", "left")
           .join(F.broadcast(top.withColumn("_one", one)), "_one", "left"))
    return out.select("total_pred", "high_pressure_zones", "incident_rows", "weather_mode", "source_mode",
                      "top_borough", "mean_temperature", "mean_precipitation")


def trailing(serving: DataFrame, hours: int = 168) -> DataFrame:
    latest = latest_hour(serving)
    if latest is None:
        return serving.limit(0)
    lo = window_start(latest, hours)
    return serving.where((F.col("timestamp") >= F.lit(lo).cast("timestamp_ntz"))
                         & (F.col("timestamp") <= F.lit(latest).cast("timestamp_ntz")))


def city_trend(serving: DataFrame, timeline: DataFrame, hours: int = 168) -> DataFrame:
    rows = trailing(serving, hours)
    by = rows.groupBy("timestamp").agg(
        F.sum("pickup_count").cast("long").alias("pickups"),
        F.sum("target").cast("long").alias("target"),
        F.sum("pred").alias("pred"),
        F.avg("ratio").alias("mean_ratio"),
        F.count_if(F.col("ratio") >= HIGH_PRESSURE).alias("high_zones"))
    t = timeline.select("timestamp", "temperature", "precipitation", "incident_count")
    return by.join(t, "timestamp", "left").select(
        "timestamp", "pickups", "target", "pred", "mean_ratio", "high_zones",
        "temperature", "precipitation", "incident_count")


def borough_trend(serving: DataFrame, ranking_zones: DataFrame, hours: int = 168) -> DataFrame:
    keep = F.broadcast(ranking_zones.where("ranking").select("zone_id"))
    rows = trailing(serving, hours).join(keep, "zone_id", "left_semi")
    return rows.groupBy("timestamp", "borough").agg(
        F.sum("pickup_count").cast("long").alias("pickups"),
        F.sum("target").cast("long").alias("target"),
        F.sum("pred").alias("pred"),
        F.avg("ratio").alias("mean_ratio"),
        F.count_if(F.col("ratio") >= HIGH_PRESSURE).alias("high_zones"),
        F.sum("zone_incident_count").cast("long").alias("zone_incidents"))


def zone_history(serving: DataFrame, zone_id: int, hours: int = 168) -> DataFrame:
    rows = trailing(serving, hours).where(F.col("zone_id") == zone_id)
    return rows.select("timestamp", "pickup_count", "pred", "source", "ratio", "label", "temperature",
                       "precipitation", "incident_flag", "event_flag", "disruption_score").orderBy("timestamp")


def prediction_errors(preds: DataFrame, zones: DataFrame, model: str | None = None,
                      zone_id: int | None = None, hours: int = 168, limit: int = 5000) -> DataFrame:
    """Stored prediction errors in the newest window of all predictions, first ``limit`` rows."""
    p, latest = preds, latest_hour(preds)
    if model is not None:
        p = p.where(F.col("model") == model)
    if zone_id is not None:
        p = p.where(F.col("zone_id") == zone_id)
    if latest is None:
        p = p.limit(0)
    else:
        p = p.where(F.col("timestamp") >= F.lit(window_start(latest, hours)).cast("timestamp_ntz"))
    z = F.broadcast(zones.select("zone_id", "zone_name", "borough"))
    err = F.col("predicted") - F.col("actual")
    out = p.join(z, "zone_id", "left").select(
        "model", "scenario", "timestamp", "zone_id", "zone_name", "borough", "actual", "predicted",
        err.alias("error"), F.abs(err).alias("abs_error"))
    # The actual value ends the ordering so that the cut at ``limit`` is
    # the same on every run.
    return out.orderBy(F.col("model").asc_nulls_last(), F.col("timestamp").asc_nulls_last(),
                       F.col("zone_id").asc_nulls_last(), F.col("scenario").asc_nulls_last(),
                       F.col("predicted").asc_nulls_last(), F.col("actual").asc_nulls_last()).limit(limit)


def actual_vs_predicted(preds: DataFrame) -> DataFrame:
    return preds.groupBy("model", "timestamp").agg(
        F.avg("actual").alias("mean_actual"), F.avg("predicted").alias("mean_predicted"),
        F.count(F.lit(1)).alias("rows"))


HEATMAP_METRICS = {"pressure_ratio": "ratio", "predicted_pickups": "pred", "pickup_count": "pickup_count",
                   "incident_context": "zone_incident_count"}


def zone_hour_heatmap(serving: DataFrame, zone_flags: DataFrame, hours: int = 168, top_n: int = 20,
                      metric: str = "pressure_ratio") -> DataFrame:
    """Hourly values of the ``top_n`` catalogue zones with the highest mean of
    ``metric`` over the trailing window (ties by zone id), one row per zone
    and window hour. Zones are ranked over their non-null values; when no
    zone has one, the first ``top_n`` zone ids are shown.

    The ranking is one row per zone (bounded by the zone catalogue), so the
    chosen ids are broadcast back to the window's rows.
    """
    col_name = HEATMAP_METRICS.get(metric, "ratio")
    ok = zone_flags.where(F.col("catalogue")).select("zone_id")
    rows = (trailing(serving, hours).join(F.broadcast(ok), "zone_id", "left_semi")
            .select("zone_id", "zone_name", "borough", "timestamp",
                    F.col(col_name).cast("double").alias("value")))
    per_zone = rows.groupBy("zone_id").agg(F.avg("value").alias("_mean"))
    order = Window.orderBy(F.col("_mean").desc_nulls_last(), F.col("zone_id"))
    have_values = F.max(F.col("_mean").isNotNull().cast("int")).over(Window.partitionBy())
    ranked = (per_zone.withColumn("_any", have_values)
              .where((F.col("_any") == 0) | F.col("_mean").isNotNull())
              .withColumn("_rank", F.row_number().over(order))
              .where(F.col("_rank") <= top_n).select("zone_id"))
    return (rows.join(F.broadcast(ranked), "zone_id", "left_semi")
            .select("zone_id", "zone_name", "borough", "timestamp", F.hour("timestamp").alias("hour"), "value",
                    F.lit(metric).alias("metric"))
            .orderBy("zone_id", "timestamp"))


def peak_hour_grid(serving: DataFrame, zone_flags: DataFrame, hours: int = 168, top_n: int = 20) -> DataFrame:
    """Highest pressure ratio at each hour of day for the zone names with the highest peaks
    of the trailing window (ids sharing a name merged)."""
    ok = zone_flags.where("catalogue").select("zone_id")
    rows = trailing(serving, hours).join(F.broadcast(ok), "zone_id", "left_semi").where("ratio IS NOT NULL")
    at = lambda h: F.max(F.when(F.hour("timestamp") == h, F.col("ratio"))).alias(f"h{h}")
    grid = rows.groupBy("zone_name").agg(F.max("ratio").alias("peak"), *[at(h) for h in range(24)])
    return grid.orderBy(F.round("peak", 6).desc(), "zone_name").limit(top_n)


def compare_periods(serving: DataFrame, preds: DataFrame, periods: list[tuple], model: str = "XGBoost") -> DataFrame:
    """Each zone's pickups, mean pressure ratio and prediction error in two periods.

    A period is (start, end), both included; None leaves that side open.
    """
    def inside(start, end) -> Column:
        from_start = F.lit(True) if start is None else F.col("timestamp") >= F.lit(start).cast("timestamp_ntz")
        return from_start & (F.lit(True) if end is None else F.col("timestamp") <= F.lit(end).cast("timestamp_ntz"))

    pickups, ratios, errors = [], [], []
    for i, period in enumerate(periods, 1):
        pickups.append(F.coalesce(F.sum(F.when(inside(*period), F.col("pickup_count"))), F.lit(0)).cast("long").alias(f"pickups_{i}"))
        ratios.append(F.avg(F.when(inside(*period), F.col("ratio"))).alias(f"ratio_{i}"))
        errors.append(F.avg(F.when(inside(*period), F.abs(F.col("predicted") - F.col("actual")))).alias(f"mae_{i}"))
    demand = serving.groupBy("zone_id").agg(*pickups, *ratios)
    error = preds.where(F.col("model") == model).groupBy("zone_id").agg(*errors)
    change = F.when(F.col("pickups_1") != 0, 100.0 * (F.col("pickups_2") - F.col("pickups_1")) / F.col("pickups_1"))
    return demand.join(error, "zone_id", "left").select(
        "zone_id", "pickups_1", "pickups_2", change.alias("change_pct"), "ratio_1", "ratio_2", "mae_1", "mae_2")
