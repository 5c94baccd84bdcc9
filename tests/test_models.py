"""Learners on planted signals; ridge against its closed form; metrics."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from zonepulse.operators import modeling, sequences, splits
from zonepulse.sources.fits import FitStore


def test_ridge_penalty_matches_closed_form(spark):
    rng = np.random.default_rng(0)
    n, k, alpha = 200, 3, 1.5
    x = rng.normal(size=(n, k))
    x = (x - x.mean(0)) / x.std(0)
    y = x @ np.array([1.0, -2.0, 0.5]) + 3 + rng.normal(scale=0.3, size=n)
    xc, yc = x, y - y.mean()
    w = np.linalg.solve(xc.T @ xc + alpha * np.eye(k), xc.T @ yc)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)], "a double, b double, c double, y double")
    df = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)
    lr = LinearRegression(featuresCol="features", labelCol="y", regParam=alpha * float(np.std(y)) / n,
                          elasticNetParam=0.0, standardization=False, solver="normal").fit(df)
    assert np.allclose(lr.coefficients.toArray(), w, atol=1e-6)


def test_regression_metrics_conventions(spark):
    df = spark.createDataFrame([("m", 0.0, 0.0), ("m", 2.0, 1.0), ("c", 1.0, 1.0), ("c", 1.0, 1.0)],
                               "g string, y double, p double")
    r = {x["g"]: x for x in sequences.regression_metrics(df, ["g"]).collect()}
    assert r["m"]["mae"] == 0.5 and abs(r["m"]["smape"] - 100 * (0 + 2 / 3) / 2) < 1e-12
    assert abs(r["m"]["r2"] - (1 - 1 / 2)) < 1e-12
    assert r["c"]["r2"] == 1.0 and r["c"]["smape"] == 0.0


def _planted_table(spark, n_hours=400):
    rnd = random.Random(1)
    rows = []
    t0 = datetime(2024, 1, 1)
    for z in (1, 2, 3):
        for i in range(n_hours):
            base = 5 + 4 * np.sin(2 * np.pi * (i % 24) / 24) + z
            rows.append((z, t0 + timedelta(hours=i), float(max(0.0, round(base + rnd.gauss(0, 0.5))))))
    return rows


def test_learners_beat_the_mean(spark):
    rows = _planted_table(spark)
    cols = modeling.NUMERIC_FEATURES
    data = []
    for z, t, y in rows:
        feats = {c: 0.0 for c in cols}
        feats["hour"] = float(t.hour)
        feats["hour_sin"] = float(np.sin(2 * np.pi * t.hour / 24))
        feats["hour_cos"] = float(np.cos(2 * np.pi * t.hour / 24))
        data.append((z, t, int(y), "B", "S", f"Z{z}", "clear", *[feats[c] for c in cols]))
    schema = ("zone_id int, timestamp timestamp_ntz, target_pickup_count_next_hour long, borough string, "
              "service_zone string, zone_name string, weather_category string, "
              + ", ".join(f"{c} double" for c in cols))
    df = spark.createDataFrame(data, schema)
    train = df.where(F.col("timestamp") < datetime(2024, 1, 13))
    test = df.where(F.col("timestamp") >= datetime(2024, 1, 13))
    mean = train.agg(F.avg("target_pickup_count_next_hour")).first()[0]
    base_rmse = test.agg(F.sqrt(F.avg((F.col("target_pickup_count_next_hour") - mean) ** 2))).first()[0]
    small = [modeling.RIDGE,
             modeling.LearnerSpec("Random Forest", params={"numTrees": 10, "maxDepth": 5, "minInstancesPerNode": 2}),
             modeling.LearnerSpec("Gradient Boosting", params={"maxIter": 10, "stepSize": 0.3, "maxDepth": 3})]
    for spec in small:
        model = modeling.fit_pipeline(train, spec, "contextual")
        sc = modeling.score(model, test)
        rmse = sc.agg(F.sqrt(F.avg((F.col("prediction") - F.col("actual")) ** 2))).first()[0]
        assert rmse < 0.6 * base_rmse, (spec.name, rmse, base_rmse)
    # Unseen category values encode as all zeros rather than failing.
    model = modeling.fit_pipeline(train, modeling.RIDGE, "contextual")
    assert modeling.score(model, test.withColumn("zone_name", F.lit("never seen"))).count() == test.count()


def _feature_rows(spark, weather_matters: bool):
    """Invented zone-hours whose target follows the hour and, if asked, the rain of that hour."""
    rnd = random.Random(3)
    names = [c for c in modeling.NUMERIC_FEATURES if c not in ("hour", "precipitation", "pickup_count_lag_24")]
    rows = []
    for i in range(300):
        rain = float(rnd.random() < 0.4)
        for z in (1, 2, 3):
            y = 5 + i % 24 + z + 20 * rain * weather_matters
            rows.append((z, datetime(2024, 1, 1) + timedelta(hours=i), int(y), "B", "S", f"Z{z}", "clear", i % 24, rain, None if i < 24 else 9,
                         *[0.0] * len(names)))
    columns = ("zone_id int, timestamp timestamp_ntz, target_pickup_count_next_hour long, borough string, service_zone string, zone_name string, "
               "weather_category string, hour int, precipitation double, pickup_count_lag_24 int, " + ", ".join(f"{c} double" for c in names))
    rows = spark.createDataFrame(rows, columns)
    times = splits.time_split(rows.select("zone_id", "timestamp"))
    return rows.join(times.select("timestamp", "split"), "timestamp").coalesce(2).cache(), splits.expanding_folds(times, 1)


def test_unfinished_fit_is_fitted_again(spark, tmp_path):
    rows, _ = _feature_rows(spark, weather_matters=False)
    store, model = FitStore(spark, str(tmp_path)), modeling.fit_pipeline(rows, modeling.RIDGE, "base")

    class Stopped:
        def save(self, path):
            model.save(path)
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        store.fitted(("a",), Stopped)
    assert store.fitted(("a",), lambda: model).stages[-1].coefficients == model.stages[-1].coefficients
    store.fitted(("a",), lambda: pytest.fail("fitted again"))
