"""Lags, rolling statistics, targets, calendar features and holidays."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from zonepulse.functions.holidays import holiday_dates
from zonepulse.operators import features, splits

START = datetime(2024, 1, 1)


def hourly_panel(spark, hours, count):
    rows = [(z, START + timedelta(hours=i), count(i, z)) for z in (1, 2) for i in range(hours)]
    return spark.createDataFrame(rows, "zone_id int, timestamp timestamp_ntz, pickup_count bigint")


def test_reference_feature_fixture(spark):
    p = hourly_panel(spark, 200, lambda i, z: i % 10 + z)
    f = features.add_demand_features(p)
    ready = features.model_ready(f)
    assert ready.count() == 62
    r = ready.where((F.col("zone_id") == 1) & (F.col("timestamp") == START + timedelta(hours=168))).first()
    assert r["pickup_count"] == 9 and r["pickup_count_lag_1"] == 8 and r["pickup_count_lag_24"] == 5
    assert r["pickup_count_lag_168"] == 1
    assert abs(r["pickup_count_roll_mean_3"] - 7) < 1e-12
    assert r["target_pickup_count_next_hour"] == 10


def test_rolling_is_null_until_full_and_excludes_current(spark):
    p = hourly_panel(spark, 30, lambda i, z: i)
    rows = {(r["zone_id"], r["timestamp"]): r for r in features.add_demand_features(p).collect()}
    assert rows[(1, START + timedelta(hours=2))]["pickup_count_roll_mean_3"] is None
    r = rows[(1, START + timedelta(hours=3))]
    assert r["pickup_count_roll_mean_3"] == 1.0
    r24 = rows[(1, START + timedelta(hours=24))]
    assert abs(r24["pickup_count_roll_mean_24"] - 11.5) < 1e-12
    assert r24["demand_pressure_ratio"] == 25 / 11.5
    # A zero trailing mean gives no ratio.
    z = hourly_panel(spark, 30, lambda i, z: 0)
    assert features.add_demand_features(z).where(F.col("demand_pressure_ratio").isNotNull()).count() == 0


def test_future_rows_do_not_change_lags(spark):
    p = hourly_panel(spark, 50, lambda i, z: i % 7)
    q = p.withColumn("pickup_count", F.when(F.col("timestamp") == START + timedelta(hours=49), 999)
                     .otherwise(F.col("pickup_count")))
    a = features.add_demand_features(p).where(F.col("timestamp") < START + timedelta(hours=49))
    b = features.add_demand_features(q).where(F.col("timestamp") < START + timedelta(hours=49))
    cols = [c for c in a.columns if "target" not in c and "ratio" not in c]
    assert a.select(cols).exceptAll(b.select(cols)).count() == 0


def test_observed_holidays(spark):
    d = {r["holiday_date"] for r in holiday_dates(spark, 2021, 2024).collect()}
    assert date(2021, 12, 31) in d          # New Year 2022 falls on a Saturday
    assert date(2024, 1, 1) in d and date(2024, 1, 15) in d and date(2024, 2, 19) in d
    assert date(2024, 5, 27) in d and date(2024, 11, 28) in d and date(2021, 6, 18) in d
    assert date(2020, 6, 19) not in {r["holiday_date"] for r in holiday_dates(spark, 2020, 2020).collect()}


def test_calendar_columns(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 6, 8, 0),)], "timestamp timestamp_ntz")
    r = features.add_calendar_features(df, 2024, 2024).first()
    assert r["day_of_week"] == 5 and r["is_weekend"] == 1 and r["is_rush_hour"] == 1
    assert r["week_of_year"] == 1 and r["is_holiday"] == 0


def test_split_and_folds_fixture(spark):
    p = hourly_panel(spark, 220, lambda i, z: i % 24 + z)
    ready = features.model_ready(features.add_demand_features(p)).select("zone_id", "timestamp")
    assert ready.count() == 102
    s = splits.time_split(ready)
    counts = {r["split"]: r["n"] for r in s.groupBy("split").agg(F.count("*").alias("n")).collect()}
    assert counts == {"train": 35, "validation": 8, "test": 8}
    folds = splits.expanding_folds(s, 3)
    per = {(r["fold"], r["role"]): r["n"] for r in folds.groupBy("fold", "role").agg(F.count("*").alias("n")).collect()}
    assert [per[(i, "train")] for i in range(3)] == [13, 23, 33]
    assert all(per[(i, "validate")] == 10 for i in range(3))


def test_thin_timestamps_even_spacing(spark):
    p = hourly_panel(spark, 400, lambda i, z: 1)
    ready = features.model_ready(features.add_demand_features(p)).select("zone_id", "timestamp")
    thin = splits.thin_timestamps(ready, cap=20)
    ts = sorted({r["timestamp"] for r in thin.collect()})
    assert len(ts) == 10 and thin.count() == 20
    assert ts[0] == START + timedelta(hours=168) and ts[-1] == START + timedelta(hours=398)
