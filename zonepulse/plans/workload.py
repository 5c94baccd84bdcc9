"""Derived tables of one input folder, built once and staged as Parquet.

A ``Workload`` reads the raw tables of a folder and builds the shared
intermediate tables the jobs need (clean trips, panel, features, context,
serving frame). Each intermediate is written once under the session's
checkpoint folder and read back, which cuts the lineage (a lost executor
recomputes from the staged files, not from raw trips) and lets many jobs
reuse one computation. Workloads are cached per session and folder; the
cache key includes file sizes and modification times, so changed inputs
are rebuilt.
"""

from __future__ import annotations

import hashlib
import os
import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.operators import (calendars, cleaning, context, features, incidents, panel,
                                 predictions, weather, zones)
from zonepulse.session import apply_conf, staging_root, store_root
from zonepulse.sources.fits import FitStore
from zonepulse.sources.tables import read_table, read_trips, table_path

RAW_TABLES = ["taxi_trips", "taxi_zones", "zone_shapes", "weather_readings", "collisions",
              "city_events", "road_closures", "model_predictions", "simulation_requests",
              "severity_scenarios"]

# Largest zone catalogue we broadcast without looking (a city has hundreds).
ZONE_BROADCAST_LIMIT = 100_000

_CACHE: dict = {}
_LOCK = threading.Lock()


def _fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Changes whenever a file of a raw table is added, removed or replaced, on any storage."""
    h = hashlib.sha1(data_dir.encode())
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for t in RAW_TABLES:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, t))
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            h.update(f"{t}:-".encode())
            continue
        size = fs.getContentSummary(path)
        h.update(f"{t}:{size.getLength()}:{size.getFileCount()}:{fs.getFileStatus(path).getModificationTime()}".encode())
    return h.hexdigest()[:16]


def workload(spark: SparkSession, data_dir: str) -> "Workload":
    """The cached workload of ``data_dir`` for this session."""
    apply_conf(spark)
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir) if "://" not in data_dir else data_dir,
           _fingerprint(spark, data_dir))
    with _LOCK:
        w = _CACHE.get(key)
        if w is None:
            w = Workload(spark, data_dir, key[2])
            _CACHE[key] = w
        return w


class Workload:
    """Raw tables and staged derived tables of one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str, tag: str = "adhoc"):
        self.spark = spark
        self.data_dir = data_dir
        self.tag = tag
        self.stage_dir = os.path.join(staging_root(spark), tag)
        self._lock = threading.RLock()

    # ---- raw inputs -----------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        if name == "taxi_trips":
            return read_trips(self.spark, self.data_dir)
        if "://" not in self.data_dir and not os.path.exists(table_path(self.data_dir, name)):
            from zonepulse.sources.landed import read_delivered
            delivered = read_delivered(self.spark, self.data_dir, name)
            if delivered is not None:
                return delivered
        return read_table(self.spark, self.data_dir, name)

    def stage(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` once under the staging folder and read it back."""
        path = os.path.join(self.stage_dir, name)
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def stage_by_month(self, name: str, df: DataFrame) -> DataFrame:
        """Stage zone-hour rows partitioned by the month of their hour."""
        month = F.date_format("timestamp", "yyyy-MM")
        return self.stage(name, df.withColumn("hour_month", month), ["hour_month"]).drop("hour_month")

    # ---- dimensions -----------------------------------------------------
    @cached_property
    def zones(self) -> DataFrame:
        z = zones.zone_dimension(self.raw("taxi_zones"))
        staged = self.stage("zone_dimension", z.coalesce(1))
        n = staged.count()
        if n > ZONE_BROADCAST_LIMIT:
            raise ValueError(f"zone lookup has {n} rows; expected a catalogue of at most "
                             f"{ZONE_BROADCAST_LIMIT}")
        return staged

    @cached_property
    def shapes(self) -> DataFrame:
        s = self.raw("zone_shapes")
        n = s.count()
        if n > ZONE_BROADCAST_LIMIT:
            raise ValueError(f"zone_shapes has {n} rows; too many to index by broadcast")
        return s

    # ---- trips ----------------------------------------------------------
    @cached_property
    def classified_trips(self) -> DataFrame:
        """Distinct trips with their outcome, stored as they are read: a table partitioned by outcome would be sorted first."""
        return self.stage("classified_trips", cleaning.classify_trips(self.raw("taxi_trips"), self.zones))

    @cached_property
    def clean_trips(self) -> DataFrame:
        return cleaning.clean_trips(self.classified_trips)

    @cached_property
    def cleaning_audit(self) -> DataFrame:
        return self.stage("cleaning_audit", cleaning.cleaning_audit(self.classified_trips))

    @cached_property
    def zone_hour_aggregate(self) -> DataFrame:
        return self.stage("zone_hour_aggregate", panel.zone_hour_aggregate(self.clean_trips))

    @cached_property
    def panel(self) -> DataFrame:
        p = panel.dense_panel(self.zone_hour_aggregate, self.zones)
        return self.stage_by_month("panel", p)

    @cached_property
    def year_range(self) -> tuple[int, int]:
        lo, hi = panel.hour_bounds(self.panel)
        if lo is None:
            return 2000, 2000
        return lo.year, hi.year

    @cached_property
    def features(self) -> DataFrame:
        """Panel + lags, rolling stats, target, pressure ratio and calendar."""
        f = features.add_demand_features(self.panel)
        f = features.add_calendar_features(f, *self.year_range)
        return self.stage("panel_features", f)

    @cached_property
    def model_ready(self) -> DataFrame:
        return features.model_ready(self.features)

    @cached_property
    def splits(self) -> DataFrame:
        from zonepulse.operators.splits import time_split
        return self.stage("time_split", time_split(self.model_ready.select("zone_id", "timestamp")).coalesce(1))

    # ---- context --------------------------------------------------------
    @cached_property
    def weather(self) -> DataFrame:
        return self.stage("weather_context", weather.weather_context(self.raw("weather_readings")).coalesce(1))

    @cached_property
    def mapped_collisions(self) -> DataFrame:
        m = incidents.mapped_collisions(self.raw("collisions"), self.shapes, keep_coordinates=True)
        return self.stage("mapped_collisions", m)

    @cached_property
    def incident_hourly(self) -> DataFrame:
        return incidents.incident_hourly(self.mapped_collisions)

    @cached_property
    def calendar_hours(self) -> DataFrame:
        return calendars.calendar_hours(self.raw("city_events"), self.raw("road_closures"))

    @cached_property
    def panel_keys(self) -> DataFrame:
        return self.panel.select("zone_id", "timestamp")

    @cached_property
    def context(self) -> DataFrame:
        inc = incidents.incident_context(self.panel_keys, self.incident_hourly)
        cal = calendars.calendar_context(self.panel_keys, self.calendar_hours)
        ctx = context.zone_hour_context(inc, cal, self.weather)
        return self.stage_by_month("zone_hour_context", ctx)

    @cached_property
    def feature_table(self) -> DataFrame:
        from zonepulse.operators.modeling import feature_table
        return self.stage("feature_table", feature_table(self.features, self.context))

    @cached_property
    def labelled_features(self) -> DataFrame:
        """Feature table with each row's time split."""
        return self.feature_table.join(F.broadcast(self.splits.select("timestamp", "split")), "timestamp")

    @cached_property
    def fits(self) -> FitStore:
        """Model fits of this version of the input tables; they outlast the session."""
        return FitStore(self.spark, os.path.join(store_root(self.spark), "fits", self.tag))

    def fitted_model(self, learner: str, feature_set: str = "contextual"):
        """A learner fitted on the train split, loaded where it was fitted before."""
        from zonepulse.operators import modeling
        spec = modeling.LEARNERS[learner]
        with self._lock:
            return self.fits.fitted(modeling.fit_key(spec, feature_set), lambda: modeling.fit_pipeline(
                self.labelled_features.where(F.col("split") == "train"), spec, feature_set))

    @cached_property
    def horizon_windows_split(self) -> DataFrame:
        """Horizon windows with a 70 / 15 / 15 time split of their anchors:
        ``x`` is the 48 x 7 input window flattened step by step, ``y`` the
        next 24 counts and ``benchmark`` the last 24 counts."""
        from zonepulse.operators.sequences import horizon_windows
        from zonepulse.operators.splits import time_split
        win = horizon_windows(self.features)
        anchors = time_split(win.select(F.col("anchor_timestamp").alias("timestamp"))).select(
            F.col("timestamp").alias("anchor_timestamp"), "split")
        out = (win.join(F.broadcast(anchors), "anchor_timestamp")
               .select("zone_id", "anchor_timestamp", "split", F.flatten("input_window").alias("x"),
                       F.col("target_window").alias("y"), F.col("benchmark_window").alias("benchmark"),
                       (F.col("split") == "validation").alias("is_validation")))
        return self.stage("horizon_windows_split", out)

    def sequence_model(self, cfg):
        """A sequence forecaster trained on the train and validation windows,
        loaded where it was trained before; returns a ``TrainResult``."""
        from zonepulse.operators import neural
        with self._lock:
            return self.fits.trained(cfg.key(), lambda: neural.train(self.horizon_windows_split.where(F.col("split") != "test"), cfg))

    # ---- predictions and serving -----------------------------------------
    @cached_property
    def predictions(self) -> DataFrame:
        return predictions.union_predictions(self.raw("model_predictions"))

    def resolved(self, model: str = "XGBoost", fallback: bool = True) -> DataFrame:
        base = self.features.select("zone_id", "timestamp", "pickup_count",
                                    "target_pickup_count_next_hour", "pickup_count_roll_mean_24")
        return predictions.resolve_predictions(base, self.predictions, model, fallback)

    def pressure(self, model: str = "XGBoost", fallback: bool = True, floor: float | None = None) -> DataFrame:
        return predictions.add_pressure(self.resolved(model, fallback), floor)

    @cached_property
    def serving(self) -> DataFrame:
        """Default serving frame: pressure (XGBoost, fallback on) joined to
        context, incident score and zone attributes, one row per panel row."""
        return self.serving_for("XGBoost")

    def serving_for(self, model: str) -> DataFrame:
        from zonepulse.operators import monitoring
        with self._lock:
            cache = self.__dict__.setdefault("_serving", {})
            if model not in cache:
                p = self.pressure(model)
                ctx = monitoring.add_incident_score(self.context)
                z = F.broadcast(self.zones.select("zone_id", "borough", "zone_name"))
                frame = (p.join(ctx, ["zone_id", "timestamp"], "left").join(z, "zone_id", "left"))
                cache[model] = self.stage("serving_" + hashlib.sha1(model.encode()).hexdigest()[:10], frame)
            return cache[model]
