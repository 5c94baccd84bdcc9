"""Sequence windows and the as-of lookup against brute-force versions, the
trip quarantine against the audit, and saved models against a round trip."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonepulse.operators import scenarios, sequences

T0 = datetime(2024, 1, 1)


def _small_features(spark, zones=(3, 7), hours=90, seed=5):
    rnd = random.Random(seed)
    rows = []
    for z in zones:
        # Zone 7 starts later, so windows must not cross zones.
        start = 0 if z == 3 else 10
        for h in range(start, hours):
            vals = [float(rnd.randint(0, 9))] + [round(rnd.uniform(-1, 1), 3) for _ in range(4)] + [
                float(rnd.randint(0, 1)), float(rnd.randint(0, 1))]
            rows.append((z, T0 + timedelta(hours=h), *vals, rnd.randint(0, 5)))
    cols = ["zone_id", "timestamp", *sequences.SEQUENCE_FEATURES, "target_pickup_count_next_hour"]
    return rows, spark.createDataFrame(rows, cols)


def test_horizon_windows_match_brute_force(spark):
    rows, df = _small_features(spark)
    got = {(r["zone_id"], r["anchor_timestamp"]): r for r in sequences.horizon_windows(df).collect()}
    expected = {}
    for z in {r[0] for r in rows}:
        series = sorted([r for r in rows if r[0] == z], key=lambda r: r[1])
        for t in range(47, len(series) - 24):
            expected[(z, series[t][1])] = (
                [list(s[2:9]) for s in series[t - 47:t + 1]],
                [s[2] for s in series[t + 1:t + 25]],
                [s[2] for s in series[t - 23:t + 1]],
            )
    assert set(got) == set(expected)
    for k, (inp, tgt, bench) in expected.items():
        r = got[k]
        assert r["input_window"] == inp
        assert r["target_window"] == tgt
        assert r["benchmark_window"] == bench
        assert r["target_start_timestamp"] == k[1] + timedelta(hours=1)


def test_history_windows_match_brute_force(spark):
    rows, df = _small_features(spark, hours=40)
    feats = ["pickup_count", "hour_sin"]
    got = {(r["zone_id"], r["timestamp"]): r for r in sequences.history_windows(df, feats, 24).collect()}
    expected = {}
    for z in {r[0] for r in rows}:
        series = sorted([r for r in rows if r[0] == z], key=lambda r: r[1])
        for t in range(23, len(series)):
            expected[(z, series[t][1])] = ([[s[2], s[3]] for s in series[t - 23:t + 1]], float(series[t][9]))
    assert set(got) == set(expected)
    for k, (win, target) in expected.items():
        assert got[k]["window"] == win
        assert got[k]["target"] == target


def test_asof_lookup_matches_brute_force(spark):
    hours = [T0 + timedelta(hours=h) for h in (0, 1, 2, 5, 6, 9)]
    trend = spark.createDataFrame(
        [(h, b, float(i), float(i) / 10) for i, h in enumerate(hours) for b in ("East", "West")],
        "timestamp timestamp_ntz, borough string, pred double, mean_ratio double")
    probe_times = [T0 + timedelta(hours=2), T0 + timedelta(hours=3, minutes=30), T0 - timedelta(hours=4),
                   T0 + timedelta(hours=12), T0 + timedelta(hours=9), None]
    probes = spark.createDataFrame([(p,) for p in probe_times], "probe timestamp_ntz")
    got = sorted((r["probe"], r["matched"], r["exact"], r["borough"])
                 for r in scenarios.asof_lookup(probes, trend).collect())
    expected = set()
    for p in probe_times:
        q = p if p is not None else max(hours)
        before = [h for h in hours if h <= q]
        m = max(before) if before else min(hours)
        for b in ("East", "West"):
            expected.add((q, m, q == m, b))
    assert got == sorted(expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quarantine_reconciles_with_audit(spark, data_root, folder):
    from zonepulse.plans import jobs
    d = os.path.join(data_root, folder)
    raw = spark.read.parquet(os.path.join(d, "taxi_trips.parquet")).count()
    clean = jobs.clean_trips(spark, d).count()
    rejected = {r["stage"]: r["rows"] for r in
                jobs.rejected_trips(spark, d).groupBy("stage").agg(F.sum("rows").alias("rows")).collect()}
    assert clean + sum(rejected.values()) == raw
    audit = {r["name"]: r["rows_dropped"] for r in
             jobs.trip_cleaning_audit(spark, d).where(F.col("measure") == "stage").collect()}
    assert {k: v for k, v in audit.items() if v} == rejected


def test_saved_model_round_trip(spark, data_root):
    from zonepulse.operators import modeling
    from zonepulse.plans import jobs
    d = os.path.join(data_root, "sf0.001")
    w = jobs.workload(spark, d)
    test_rows = w.labelled_features.where(F.col("split") == "test")
    direct = {(r["zone_id"], r["timestamp"]): r["prediction"] for r in
              modeling.score(w.fitted_model(modeling.RIDGE.name), test_rows).collect()}
    loaded = {(r["zone_id"], r["timestamp"]): r["prediction"] for r in jobs.batch_score(spark, d).collect()}
    assert loaded.keys() == direct.keys() and len(loaded) > 0
    assert np.allclose([loaded[k] for k in direct], [direct[k] for k in direct], rtol=1e-9, atol=1e-9)


def test_feature_table_shape_and_keys(spark, data_root):
    from zonepulse.plans import jobs
    d = os.path.join(data_root, "odd")
    ft = jobs.feature_table(spark, d)
    assert len(ft.columns) == 65
    n = ft.count()
    assert n == ft.select("zone_id", "timestamp").distinct().count()
    assert n == jobs.model_ready_rows(spark, d).count()
    assert ft.where(F.col("target_pickup_count_next_hour").isNull()).count() == 0
