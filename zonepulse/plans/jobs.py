"""Named jobs over a folder of landed tables.

Each job takes ``(spark, data_dir)`` plus optional parameters and returns a
DataFrame. Jobs share staged intermediate tables through ``workload``.
"""

from __future__ import annotations

import hashlib
import os
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.functions.columns import month_of_file, parse_minute_text
from zonepulse.operators import (backtest, calendars, cleaning, context, evaluation, modeling, features, incidents, monitoring,
                                 panel, predictions, profiling, scenarios, sequences, serving, splits, weather, zones)
from zonepulse.plans.workload import workload
from zonepulse.session import apply_conf, store_root
from zonepulse.sources import sinks
from zonepulse.sources.sinks import PanelStore
from zonepulse.streaming import live_counts
from zonepulse.sources.tables import table_path

# ---------------------------------------------------------------- cleaning


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, de-duplicated trips with duration and pickup hour.

    Clean and rejected trips and the cleaning audit are stored as tables."""
    w = workload(spark, data_dir)
    w.cleaning_audit  # stored beside the trips
    return w.clean_trips


def trip_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in / dropped / out per cleaning stage and hits per outlier rule."""
    return workload(spark, data_dir).cleaning_audit


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined trip rows with their first failing stage."""
    return cleaning.rejected_trips(workload(spark, data_dir).classified_trips)


def zone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone lookup keyed by zone id."""
    return workload(spark, data_dir).zones


def reportable_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue and ranking flags per zone, with catalogue order."""
    return zones.reportable_zones(workload(spark, data_dir).zones)


def zone_shape_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone polygons completed with lookup attributes."""
    w = workload(spark, data_dir)
    return zones.zone_shape_catalog(w.shapes, w.zones)


def scan_month_range(spark: SparkSession, data_dir: str, start_month: str = "2024-01",
                     end_month: str = "2024-03") -> DataFrame:
    """Raw trips whose source file month lies in [start_month, end_month]."""
    w = workload(spark, data_dir)
    fm = month_of_file("source_file")
    return (w.raw("taxi_trips").withColumn("file_month", fm)
            .where(F.col("file_month").between(start_month, end_month))
            .select("source_file", "file_month", "tpep_pickup_datetime", "PULocationID", "total_amount"))


def cap_rows_per_file(spark: SparkSession, data_dir: str, n: int = 300_000, seed: int = 42) -> DataFrame:
    """At most n seeded-random rows from each source file."""
    from zonepulse.operators.sampling import cap_rows_per_group
    w = workload(spark, data_dir)
    capped = cap_rows_per_group(w.raw("taxi_trips"), "source_file", n, seed)
    return capped.select("source_file", "tpep_pickup_datetime", "PULocationID", "total_amount")


# ---------------------------------------------------------------- panel


def zone_hour_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand and trip statistics per pickup zone and hour."""
    return workload(spark, data_dir).zone_hour_aggregate


def zone_hour_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense zone-hour panel with zero counts and median-filled statistics."""
    return workload(spark, data_dir).panel


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["hour", "day_of_week", "day_of_month", "month", "week_of_year", "is_weekend", "is_rush_hour",
            "hour_sin", "hour_cos", "dow_sin", "dow_cos", "is_holiday"]
    return workload(spark, data_dir).features.select("zone_id", "timestamp", *cols)


def demand_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload(spark, data_dir).features.select(
        "zone_id", "timestamp", *[f"pickup_count_lag_{k}" for k in features.LAGS])


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload(spark, data_dir).features.select(
        "zone_id", "timestamp", "pickup_count_roll_mean_3", "pickup_count_roll_mean_6",
        "pickup_count_roll_mean_24", "pickup_count_roll_std_24", "pickup_count_roll_mean_168",
        "pickup_count_roll_std_168")


def next_hour_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload(spark, data_dir).features.select(
        "zone_id", "timestamp", "target_pickup_count_next_hour", "demand_pressure_ratio")


def model_ready_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready keys and target, with each zone's kept-row count."""
    ready = workload(spark, data_dir).model_ready
    per_zone = ready.groupBy("zone_id").agg(F.count(F.lit(1)).alias("rows_in_zone"))
    return (ready.select("zone_id", "timestamp", "target_pickup_count_next_hour")
            .join(per_zone, "zone_id"))


# ---------------------------------------------------------------- context


def weather_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload(spark, data_dir).weather.select(
        "timestamp", "temperature", "precipitation", "snowfall", "wind_speed", "humidity",
        "weather_code", "weather_category")


def weather_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.weather_category_counts(workload(spark, data_dir).weather)


def map_collisions_to_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload(spark, data_dir).mapped_collisions.select("collision_id", "timestamp", "zone_id", "intensity")


def incident_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload(spark, data_dir).incident_hourly


def incident_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload(spark, data_dir).context.select(
        "zone_id", "timestamp", "zone_incident_count", "citywide_incident_count", "incident_intensity",
        "incident_flag")


def incident_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    w = workload(spark, data_dir)
    return incidents.incident_coverage(w.raw("collisions"), w.mapped_collisions, w.context)


def calendar_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload(spark, data_dir).calendar_hours


def calendar_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload(spark, data_dir).context.select(
        "zone_id", "timestamp", "event_active", "event_intensity", "road_closure_flag")


def zone_hour_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload(spark, data_dir).context.select(
        "zone_id", "timestamp", "temperature", "precipitation", "weather_category", "weather_available",
        "event_intensity_score", "road_disruption_flag", "event_flag", "disruption_score",
        "event_mapping_quality")


def context_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    w = workload(spark, data_dir)
    return context.context_timeline(w.weather, w.mapped_collisions)


def _interaction_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    w = workload(spark, data_dir)
    f = w.features.select("zone_id", "timestamp", "pickup_count", "is_rush_hour", "pickup_count_roll_mean_24")
    return context.context_interactions(f.join(w.context, ["zone_id", "timestamp"]))


def context_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _interaction_frame(spark, data_dir).select(
        "zone_id", "timestamp", "rain_indicator", "heavy_rain_indicator", "snowfall_indicator",
        "rain_x_rush_hour", "snow_x_zone_demand", "event_x_baseline_demand", "accident_x_pickup_pressure")


# ---------------------------------------------------------------- predictions and serving


def union_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload(spark, data_dir).predictions


def resolve_predictions(spark: SparkSession, data_dir: str, model: str = "XGBoost",
                        fallback: bool = True) -> DataFrame:
    return workload(spark, data_dir).resolved(model, fallback).select(
        "zone_id", "timestamp", "pickup_count", "target", "pred", "source")


def pressure_ratio(spark: SparkSession, data_dir: str, model: str = "XGBoost") -> DataFrame:
    return workload(spark, data_dir).serving_for(model).select(
        "zone_id", "timestamp", "pred", "roll24", "ratio", "label")


def pressure_snapshot(spark: SparkSession, data_dir: str, hour: datetime | None = None,
                      borough: str | None = None, limit: int | None = None,
                      model: str = "XGBoost") -> DataFrame:
    return serving.pressure_snapshot(workload(spark, data_dir).serving_for(model), hour, borough, limit)


def snapshot_summary(spark: SparkSession, data_dir: str, hour: datetime | None = None,
                     borough: str | None = None, limit: int | None = None,
                     model: str = "XGBoost") -> DataFrame:
    s = workload(spark, data_dir).serving_for(model)
    hour = serving.snapshot_hour(s, hour)
    return serving.snapshot_summary(serving.pressure_snapshot(s, hour, borough, limit), s, hour)


def city_trend(spark: SparkSession, data_dir: str, hours: int = 168, model: str = "XGBoost") -> DataFrame:
    w = workload(spark, data_dir)
    return serving.city_trend(w.serving_for(model), context.context_timeline(w.weather, w.mapped_collisions), hours)


def borough_trend(spark: SparkSession, data_dir: str, hours: int = 168, model: str = "XGBoost") -> DataFrame:
    w = workload(spark, data_dir)
    return serving.borough_trend(w.serving_for(model), zones.reportable_zones(w.zones), hours)


def zone_history(spark: SparkSession, data_dir: str, zone_id: int | None = None, hours: int = 168,
                 model: str = "XGBoost") -> DataFrame:
    """One zone's recent series; by default the zone with the most pickups."""
    w = workload(spark, data_dir)
    if zone_id is None:
        top = (w.panel.groupBy("zone_id").agg(F.sum("pickup_count").alias("_s"))
               .orderBy(F.col("_s").desc(), "zone_id").limit(1).collect())
        zone_id = top[0]["zone_id"] if top else -1
    return serving.zone_history(w.serving_for(model), zone_id, hours)


def zone_hour_heatmap(spark: SparkSession, data_dir: str, hours: int = 168, top_n: int = 20,
                      metric: str = "pressure_ratio", model: str = "XGBoost") -> DataFrame:
    """Hourly values of the zones with the highest mean pressure ratio (or
    prediction, pickups or incidents) over the trailing window, for a
    zone-by-hour heatmap."""
    w = workload(spark, data_dir)
    return serving.zone_hour_heatmap(w.serving_for(model), zones.reportable_zones(w.zones), hours, top_n, metric)


def peak_hour_grid(spark: SparkSession, data_dir: str, hours: int = 168, top_n: int = 20, model: str = "XGBoost") -> DataFrame:
    w = workload(spark, data_dir)
    return serving.peak_hour_grid(w.serving_for(model), zones.reportable_zones(w.zones), hours, top_n)


LAST_TWO_WEEKS = [(datetime(2024, 3, 18), datetime(2024, 3, 24, 23)), (datetime(2024, 3, 25), datetime(2024, 3, 31, 23))]


def compare_periods(spark: SparkSession, data_dir: str, periods: list[tuple] = LAST_TWO_WEEKS, model: str = "XGBoost") -> DataFrame:
    """Each zone's demand, pressure and prediction error in two periods of (start, end)."""
    w = workload(spark, data_dir)
    return serving.compare_periods(w.serving_for(model), w.predictions, periods, model)


def prediction_errors(spark: SparkSession, data_dir: str, model: str | None = None,
                      zone_id: int | None = None, hours: int = 168, limit: int = 5000) -> DataFrame:
    w = workload(spark, data_dir)
    return serving.prediction_errors(w.predictions, w.zones, model, zone_id, hours, limit)


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.actual_vs_predicted(workload(spark, data_dir).predictions)


# ---------------------------------------------------------------- monitoring


def _frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload(spark, data_dir).serving


def incident_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _frame(spark, data_dir).select("zone_id", "timestamp", "score", "active", "reasons")


def hourly_watchlist(spark: SparkSession, data_dir: str, k: int = 5, metric: str = "ratio") -> DataFrame:
    return monitoring.hourly_watchlist(_frame(spark, data_dir), k, metric)


def priority_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.priority_ranking(_frame(spark, data_dir))


def pressure_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.pressure_band_counts(_frame(spark, data_dir))


def peak_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    w = workload(spark, data_dir)
    return monitoring.peak_borough(w.serving, zones.reportable_zones(w.zones))


def demand_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.demand_concentration(_frame(spark, data_dir))


def dominant_borough(spark: SparkSession, data_dir: str, hours: int = 48) -> DataFrame:
    return monitoring.dominant_borough(peak_borough(spark, data_dir), hours)


def borough_incident_load(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    return monitoring.borough_incident_load(_frame(spark, data_dir), k)


def same_hour_baseline(spark: SparkSession, data_dir: str, hours: int = 168) -> DataFrame:
    trend = city_trend(spark, data_dir, hours)
    from pyspark.sql import Window
    base = F.avg("pred").over(Window.partitionBy(F.hour("timestamp")))
    t = trend.select("timestamp", "pred").withColumn("baseline", base)
    diff = F.col("pred") - F.col("baseline")
    return t.select("timestamp", "pred", "baseline", diff.alias("diff"),
                    F.when(F.col("baseline") != 0, 100.0 * diff / F.col("baseline")).alias("pct"))


def demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.demand_quantiles(_frame(spark, data_dir))


def zone_review_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _frame(spark, data_dir)
    return monitoring.zone_review_reason(f, monitoring.demand_quantiles(f))


def monitoring_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.monitoring_priority(monitoring.hourly_counts(_frame(spark, data_dir)))


def alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    w = workload(spark, data_dir)
    f = w.serving
    return monitoring.alerts(f, monitoring.priority_ranking(f), peak_borough(spark, data_dir), w.weather)


def authority_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    w = workload(spark, data_dir)
    peaks = peak_borough(spark, data_dir)
    return monitoring.authority_recommendations(
        monitoring.hourly_counts(w.serving), peaks, monitoring.dominant_borough(peaks), w.weather)


def company_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _frame(spark, data_dir)
    return monitoring.company_recommendations(
        monitoring.hourly_counts(f), monitoring.demand_quantiles(f), monitoring.demand_concentration(f))


def influence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.influence_scores(_frame(spark, data_dir))


# ---------------------------------------------------------------- sequences


def horizon_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.horizon_windows(workload(spark, data_dir).features)


def latest_history(spark: SparkSession, data_dir: str, n: int = 48, cutoff=None) -> DataFrame:
    return sequences.latest_history(workload(spark, data_dir).panel, n, cutoff)


def naive_horizon_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.naive_horizon(sequences.latest_history(workload(spark, data_dir).panel, 24))


def horizon_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.horizon_metrics(horizon_windows(spark, data_dir))


def forecast_vs_actual(spark: SparkSession, data_dir: str, cutoff=None, model: str = "XGBoost") -> DataFrame:
    """Naive 24-hour forecast, stored model forecast and actual counts."""
    w = workload(spark, data_dir)
    if cutoff is None:
        latest = serving.latest_hour(w.panel)
        cutoff = None if latest is None else latest - timedelta(hours=24)
    hist = sequences.latest_history(w.panel, 24, cutoff)
    naive = sequences.naive_horizon(hist).withColumnRenamed("forecast", "naive")
    actual = w.panel.select("zone_id", F.col("timestamp").alias("target_timestamp"),
                            F.col("pickup_count").alias("actual"))
    stored = (w.predictions.where(F.col("model") == model)
              .groupBy("zone_id", F.timestamp_add("HOUR", F.lit(1), F.col("timestamp")).alias("target_timestamp"))
              .agg(F.avg("predicted").alias("model")))
    return (naive.join(actual, ["zone_id", "target_timestamp"], "left")
            .join(stored, ["zone_id", "target_timestamp"], "left")
            .select("zone_id", "step", "target_timestamp", "naive", "model", "actual"))


# ---------------------------------------------------------------- splits and baselines


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train / validation / test assignment of model-ready timestamps."""
    return workload(spark, data_dir).splits


def expanding_folds(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return splits.expanding_folds(workload(spark, data_dir).splits, k)


def thin_timestamps(spark: SparkSession, data_dir: str, cap: int = 80_000) -> DataFrame:
    ready = workload(spark, data_dir).model_ready.select("zone_id", "timestamp")
    return splits.thin_timestamps(ready, cap).select("zone_id", "timestamp")


def seasonal_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    w = workload(spark, data_dir)
    ready = w.model_ready.select("zone_id", "timestamp", "target_pickup_count_next_hour", "pickup_count_lag_24")
    return splits.seasonal_naive(ready, w.splits)


def panel_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    w = workload(spark, data_dir)
    ready = w.model_ready.select("zone_id", "timestamp").join(w.splits.select("timestamp", "split"), "timestamp")
    scopes = [("panel", w.panel)] + [(s, ready.where(F.col("split") == s)) for s in ("train", "validation", "test")]
    return profiling.panel_overview(scopes)


# ---------------------------------------------------------------- stored-prediction evaluation


def _scored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    p = workload(spark, data_dir).predictions
    return (p.where(F.col("actual").isNotNull() & F.col("predicted").isNotNull())
            .withColumn("p", F.greatest(F.col("predicted"), F.lit(0.0))).withColumn("y", F.col("actual")))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE, R², sMAPE of stored predictions per model and scenario."""
    return sequences.regression_metrics(_scored_predictions(spark, data_dir), ["model", "scenario"])


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.leaderboard(regression_metrics(spark, data_dir))


def context_sensitivity(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    return evaluation.context_sensitivity(workload(spark, data_dir).predictions, top_n)


# ---------------------------------------------------------------- profiles and reports


def _landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


PROFILED_TABLES = ["taxi_trips", "taxi_zones", "weather_readings", "collisions", "city_events",
                   "road_closures", "model_predictions"]


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and duplicate rows of each landed input table."""
    out = None
    for t in PROFILED_TABLES:
        p = profiling.dataset_profile(t, _landed(spark, data_dir, t))
        out = p if out is None else out.unionByName(p)
    return out


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    out = None
    for t in PROFILED_TABLES:
        p = profiling.missing_profile(t, _landed(spark, data_dir, t))
        out = p if out is None else out.unionByName(p)
    return out


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["passenger_count", "trip_distance", "fare_amount", "total_amount", "tip_amount",
            "trip_duration_minutes"]
    return profiling.numeric_profile(workload(spark, data_dir).clean_trips, cols)


WEATHER_MEASURES = {"temperature_2m": "temperature", "precipitation": "precipitation", "snowfall": "snowfall",
                    "wind_speed_10m": "wind_speed", "relative_humidity_2m": "humidity"}


def feature_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values of the weather measures before and after repair, and of the feature table by group."""
    w = workload(spark, data_dir)
    renamed = {"dow_sin": "day_of_week_sin", "dow_cos": "day_of_week_cos"}
    groups = {g: {c: renamed.get(c, c) for c in columns} for g, columns in modeling.FEATURE_GROUPS.items()}
    return (profiling.missing_by_group(w.raw("weather_readings"), "raw", {"weather_features": WEATHER_MEASURES})
            .unionByName(profiling.missing_by_group(w.weather, "repaired", {"weather_features": {c: c for c in WEATHER_MEASURES.values()}}))
            .unionByName(profiling.missing_by_group(w.feature_table, "features", groups)))


def weather_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    w = workload(spark, data_dir)
    return weather.weather_demand(w.panel, w.weather)


def calendar_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    w = workload(spark, data_dir)
    return calendars.calendar_impact(w.raw("city_events"), w.raw("road_closures"), w.panel)


def zone_supply_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.supply_balance(workload(spark, data_dir).clean_trips)


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    w = workload(spark, data_dir)
    return profiling.hour_of_day_profile(w.panel, w.mapped_collisions)


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    w = workload(spark, data_dir)
    parts = [
        ("pickup_count", w.panel.select(F.col("pickup_count").cast("double").alias("x")), 40),
        ("trip_distance", w.clean_trips.select(F.col("trip_distance").alias("x")), 40),
        ("trip_duration_minutes", w.clean_trips.select(F.col("trip_duration_minutes").alias("x")), 40),
        ("event_intensity_score", w.context.where(F.col("event_intensity_score") > 0)
         .select(F.col("event_intensity_score").alias("x")), 40),
        ("temperature", w.weather.select(F.col("temperature").alias("x")), 30),
    ]
    out = None
    for name, values, bins in parts:
        h = profiling.histogram(values, name, bins)
        out = h if out is None else out.unionByName(h)
    return out


def demand_event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    w = workload(spark, data_dir)
    f = w.panel.select("zone_id", "timestamp", "pickup_count").join(w.context, ["zone_id", "timestamp"])
    return profiling.demand_event_timeline(f)


def zone_hour_pivot(spark: SparkSession, data_dir: str, top_n: int = 15) -> DataFrame:
    return profiling.zone_hour_pivot(workload(spark, data_dir).panel, top_n)


def top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    w = workload(spark, data_dir)
    return profiling.top_zones(w.panel, w.mapped_collisions, w.zones)


# ---------------------------------------------------------------- what-if


def whatif_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    w = workload(spark, data_dir)
    frame = w.features.select("zone_id", "timestamp", "pickup_count", "target_pickup_count_next_hour",
                              "pickup_count_roll_mean_24").join(w.context, ["zone_id", "timestamp"])
    return scenarios.whatif_overrides(w.raw("simulation_requests"), frame, w.predictions)


def whatif_severity(spark: SparkSession, data_dir: str, model: str = "XGBoost") -> DataFrame:
    w = workload(spark, data_dir)
    s = w.serving_for(model)
    latest = serving.latest_hour(s)
    rows = s.where(F.col("timestamp") == F.lit(latest).cast("timestamp_ntz"))
    return scenarios.whatif_severity(rows, w.raw("severity_scenarios"))


def asof_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    w = workload(spark, data_dir)
    trend = borough_trend(spark, data_dir)
    probes = (w.raw("simulation_requests").select(parse_minute_text("timestamp").alias("probe")).distinct())
    return scenarios.asof_lookup(probes, trend)


# ---------------------------------------------------------------- feature table and models


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 65-column model table (model-ready rows with all features)."""
    return workload(spark, data_dir).feature_table


def encode_features(spark: SparkSession, data_dir: str, feature_set: str = "contextual") -> DataFrame:
    """Encoding fitted on training rows and applied to every row."""
    w = workload(spark, data_dir)
    rows = w.labelled_features
    enc = modeling.fit_encoder(rows.where(F.col("split") == "train"), feature_set)
    return enc.transform(rows).select("zone_id", "timestamp", "split", "features")


def _fitted(spark: SparkSession, data_dir: str, learner: str, feature_set: str):
    w = workload(spark, data_dir)
    return w.fitted_model(learner, feature_set)


def _forecast(spark: SparkSession, data_dir: str, learner: str, feature_set: str) -> DataFrame:
    w = workload(spark, data_dir)
    model = _fitted(spark, data_dir, learner, feature_set)
    rows = w.labelled_features.where(F.col("split") != "train")
    pred = modeling.score(model, rows).join(F.broadcast(w.splits.select("timestamp", "split")), "timestamp")
    return pred.select("zone_id", "timestamp", "split", F.lit(learner).alias("model"),
                       F.lit(feature_set).alias("scenario"), "actual", "prediction")


def ridge_forecast(spark: SparkSession, data_dir: str, feature_set: str = "contextual") -> DataFrame:
    """Ridge regression (alpha 1.5) next-hour forecasts for validation and test rows."""
    return _forecast(spark, data_dir, modeling.RIDGE.name, feature_set)


def forest_forecast(spark: SparkSession, data_dir: str, feature_set: str = "contextual") -> DataFrame:
    """Random forest (60 trees, depth 14, leaf size 2) forecasts."""
    return _forecast(spark, data_dir, modeling.FOREST.name, feature_set)


def boosted_forecast(spark: SparkSession, data_dir: str, feature_set: str = "contextual") -> DataFrame:
    """Gradient boosted trees (100 rounds, rate 0.05, depth 3) forecasts."""
    return _forecast(spark, data_dir, modeling.BOOSTED.name, feature_set)


def stochastic_boosted_forecast(spark: SparkSession, data_dir: str, feature_set: str = "contextual") -> DataFrame:
    """Boosted trees with 0.85 row and column sampling (120 rounds, depth 5)."""
    return _forecast(spark, data_dir, modeling.STOCHASTIC_BOOSTED.name, feature_set)


def feature_importance(spark: SparkSession, data_dir: str, learner: str = modeling.FOREST.name,
                       feature_set: str = "contextual") -> DataFrame:
    model = _fitted(spark, data_dir, learner, feature_set)
    numeric, categorical = modeling.FEATURE_SETS[feature_set]
    return backtest.feature_importance(model, numeric, categorical, spark)


def batch_score(spark: SparkSession, data_dir: str, learner: str = modeling.RIDGE.name,
                feature_set: str = "contextual", split: str = "test") -> DataFrame:
    """Score one split with the stored pipeline of a learner, fitted first if there is none."""
    w = workload(spark, data_dir)
    model = w.fitted_model(learner, feature_set)
    rows = w.labelled_features.where(F.col("split") == split)
    return modeling.score(model, rows).select("zone_id", "timestamp", F.lit(split).alias("split"),
                                              "actual", "prediction")


DEFAULT_LEARNERS = [backtest.SEASONAL_NAIVE, modeling.RIDGE.name, modeling.FOREST.name, modeling.BOOSTED.name,
                    modeling.STOCHASTIC_BOOSTED.name]


def backtest_predictions(spark: SparkSession, data_dir: str, feature_sets: tuple[str, ...] = ("contextual",),
                         learners: list[str] | None = None, workers: int = 6) -> DataFrame:
    """Predictions of every learner and feature set for each fold, the validation and the test rows."""
    w = workload(spark, data_dir)
    folds = splits.expanding_folds(w.splits, 3)
    learners = learners or DEFAULT_LEARNERS
    name = "-".join(["backtest", *feature_sets, *learners]).replace(" ", "_")
    return w.stage(name, backtest.backtest(w.labelled_features, folds, learners, list(feature_sets), w.fits, workers))


def backtest_models(spark: SparkSession, data_dir: str, feature_set: str = "contextual",
                    learners: list[str] | None = None, workers: int = 6) -> DataFrame:
    """CV mean / std per expanding fold and validation / test metrics per model, stored for later sessions."""
    specs = [modeling.LEARNERS.get(name) for name in learners or DEFAULT_LEARNERS]
    key = ("backtest", feature_set, *[modeling.fit_key(s, feature_set) if s else backtest.SEASONAL_NAIVE for s in specs])
    return workload(spark, data_dir).fits.table(key, lambda: backtest.summarize(
        backtest_predictions(spark, data_dir, (feature_set,), learners, workers)))


def next_hour_forecast(spark: SparkSession, data_dir: str, learners: list[str] | None = None, workers: int = 6) -> DataFrame:
    """Pickups of the coming hour in every zone by the best model of the backtest, ranked by expected
    demand pressure. The model's stored fit on the train split is used."""
    w = workload(spark, data_dir)
    best = backtest.best_model(backtest_models(spark, data_dir, "contextual", learners, workers))
    latest = F.lit(serving.latest_hour(w.panel)).cast("timestamp_ntz")
    now = modeling.model_inputs(w.features.where(F.col("timestamp") == latest), w.context)
    if best == backtest.SEASONAL_NAIVE:
        found = backtest.naive_predictions(w.labelled_features.where(F.col("split") == "train"), now)
    else:
        found = modeling.score(w.fitted_model(best), now)
    baseline = w.features.where(F.col("timestamp") == latest).select("zone_id", F.col("pickup_count_roll_mean_24").alias("baseline"))
    return predictions.rank_next_hour(found.join(baseline, "zone_id"), best)


def context_ablation(spark: SparkSession, data_dir: str, learners: list[str] | None = None,
                     workers: int = 6) -> DataFrame:
    """Each model on base features against the same model on all features."""
    found = backtest.summarize(backtest_predictions(spark, data_dir, ("contextual", "base"), learners, workers))
    return backtest.ablation(found.where("scenario = 'base'"), found.where("scenario = 'contextual'"))


# ---------------------------------------------------------------- stores and streams


def _store(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder of a store that belongs to a data folder, whatever files land there."""
    return os.path.join(store_root(spark), hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16], name)


def prepare_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store every prepared table from the raw inputs; one row per table stored."""
    return sinks.prepare_dataset(spark, data_dir, out_dir or _store(spark, data_dir, "prepared"))


def refresh_panel_months(spark: SparkSession, data_dir: str, months: list[str] | None = None,
                         store_dir: str | None = None) -> DataFrame:
    """Refresh the stored month-partitioned panel for changed source months.

    The store lives under ``store_dir`` (default: a folder that outlasts the
    session); it is built on first use. By default the latest source month
    is refreshed, as when its file is re-landed with corrections.
    """
    w = workload(spark, data_dir)
    store = PanelStore(spark, store_dir or _store(spark, data_dir, "panel"))
    if not store.exists():
        store.build(data_dir)
    if months is None:
        latest = (w.raw("taxi_trips").select(month_of_file("source_file").alias("m"))
                  .agg(F.max("m")).first()[0])
        months = [latest] if latest else []
    if months:
        store.refresh(data_dir, months)
    return store.read().select("zone_id", "timestamp", "pickup_count", "median_duration_minutes")


def live_zone_hour_counts(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Zone-hour trip counts and fare sums maintained by a restartable stream
    over the trip files of ``data_dir``."""
    apply_conf(spark)
    out = output_dir or _store(spark, data_dir, "live_counts/output")
    ckpt = checkpoint or _store(spark, data_dir, "live_counts/checkpoint")
    live_counts.run_live_counts(spark, data_dir, out, ckpt)
    return live_counts.read_live_counts(spark, out)


def live_surge_alerts(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Zone-hours with surging demand, kept up to date by the stream of arriving trips."""
    return live_counts.surge_alerts(live_zone_hour_counts(
        spark, data_dir, output_dir or _store(spark, data_dir, "surge_alerts/output"),
        checkpoint or _store(spark, data_dir, "surge_alerts/checkpoint")))


def history_windows(spark: SparkSession, data_dir: str, history: int = 24) -> DataFrame:
    """Last 24 feature rows per zone-hour (numeric features, gaps as 0)
    labelled with the last row's next-hour target."""
    w = workload(spark, data_dir)
    return sequences.history_windows(w.feature_table, modeling.NUMERIC_FEATURES, history)


# ---------------------------------------------------------------- sequence forecasters


def _sequence_config(arch: str, epochs: int, hidden: int):
    from zonepulse.operators.neural import TrainConfig
    if arch not in ("LSTM", "GRU", "Temporal CNN"):
        raise ValueError(f"unknown architecture {arch!r}; use LSTM, GRU or Temporal CNN")
    return TrainConfig(arch=arch, epochs=epochs, hidden=hidden)


def train_sequence_forecaster(spark: SparkSession, data_dir: str, arch: str = "GRU", epochs: int = 8,
                              hidden: int = 64) -> DataFrame:
    """Train a global 24-hour sequence forecaster (LSTM, GRU or temporal CNN)
    on every train-split horizon window, with early stopping on the
    validation windows; returns the per-epoch losses and the kept epoch."""
    w = workload(spark, data_dir)
    result = w.sequence_model(_sequence_config(arch, epochs, hidden))
    rows = [(f"{arch} 24H Forecaster", h["epoch"], float(h["train_loss"]), h["validation_loss"],
             h["train_windows"], h["validation_windows"], h["is_best"]) for h in result.history]
    return spark.createDataFrame(rows, "model_name string, epoch int, train_loss double, "
                                       "validation_loss double, train_windows long, "
                                       "validation_windows long, is_best boolean")


def score_sequence_forecaster(spark: SparkSession, data_dir: str, arch: str = "GRU", epochs: int = 8,
                              hidden: int = 64, split: str | None = None) -> DataFrame:
    """24-hour forecasts of a trained sequence model for every zone and
    anchor hour, or those of one split: one row per zone, anchor and step with
    the actual count and the repeat-last-24-hours benchmark beside the forecast."""
    from zonepulse.operators import neural
    w = workload(spark, data_dir)
    cfg = _sequence_config(arch, epochs, hidden)
    result = w.sequence_model(cfg)
    win = w.horizon_windows_split if split is None else w.horizon_windows_split.where(F.col("split") == split)
    scored = neural.score(win, result.params, cfg, ["zone_id", "anchor_timestamp", "split", "y", "benchmark"])
    steps = scored.select("zone_id", "anchor_timestamp", "split",
                          F.posexplode(F.arrays_zip("forecast", "y", "benchmark")).alias("_i", "_z"))
    return steps.select(
        F.lit(f"{arch} 24H Forecaster").alias("model_name"), "zone_id", "anchor_timestamp",
        F.timestamp_add("HOUR", F.col("_i") + 1, F.col("anchor_timestamp")).alias("target_timestamp"),
        (F.col("_i") + 1).cast("int").alias("horizon_step"), "split",
        F.col("_z")["y"].alias("y_true"), F.col("_z")["forecast"].alias("y_pred"),
        F.col("_z")["benchmark"].alias("y_pred_benchmark"))


def forecaster_accuracy(spark: SparkSession, data_dir: str, archs: tuple[str, ...] = ("GRU",), epochs: int = 8,
                        hidden: int = 64) -> DataFrame:
    """Test errors of the trained 24-hour forecasters for every step ahead, beside the repeated last 24 hours."""
    scored = [score_sequence_forecaster(spark, data_dir, a, epochs, hidden, "test") for a in archs]
    return sequences.forecaster_accuracy(reduce(DataFrame.unionByName, scored))


def _best_forecaster(spark: SparkSession, data_dir: str, archs: tuple[str, ...], epochs: int, hidden: int) -> str:
    """The architecture with the lowest test error."""
    if len(archs) == 1:
        return archs[0]
    best = forecaster_accuracy(spark, data_dir, archs, epochs, hidden).where("best").first()["model_name"]
    return best.removesuffix(" 24H Forecaster")


def next_day_forecast(spark: SparkSession, data_dir: str, archs: tuple[str, ...] = ("GRU",), epochs: int = 8, hidden: int = 64) -> DataFrame:
    """Pickups of the next 24 hours in every zone by the best trained sequence model, beside the
    repeated last 24 hours. A model trained before is loaded."""
    from zonepulse.operators import neural
    w = workload(spark, data_dir)
    arch = _best_forecaster(spark, data_dir, archs, epochs, hidden)
    cfg = _sequence_config(arch, epochs, hidden)
    win = sequences.latest_windows(w.features).select("zone_id", "anchor_timestamp", F.flatten("input_window").alias("x"))
    scored = neural.score(win, w.sequence_model(cfg).params, cfg, ["zone_id", "anchor_timestamp"])
    steps = scored.select("zone_id", "anchor_timestamp", F.posexplode("forecast").alias("_i", "forecast"))
    naive = naive_horizon_forecast(spark, data_dir).select("zone_id", "step", F.col("forecast").alias("naive"))
    return steps.select("zone_id", (F.col("_i") + 1).cast("int").alias("step"),
                        F.timestamp_add("HOUR", F.col("_i") + 1, F.col("anchor_timestamp")).alias("target_timestamp"),
                        F.lit(f"{arch} 24H Forecaster").alias("model_name"), "forecast").join(naive, ["zone_id", "step"]).select(
        "zone_id", "step", "target_timestamp", "model_name", "forecast", "naive")
