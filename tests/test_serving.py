"""Prediction names, resolution, pressure, monitoring rules and what-if scoring."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from zonepulse.functions.columns import canonical_model, pressure_label, safe_ratio
from zonepulse.operators import predictions, scenarios, splits
from zonepulse.sources.tables import PREDICTION_SCHEMA

T0 = datetime(2024, 3, 1, 0)


def test_ratio_guards(spark):
    df = spark.createDataFrame([(10.0, 0.2), (5.0, 2.0), (None, 2.0), (1.0, 0.0)], "p double, b double")
    floor = [r[0] for r in df.select(safe_ratio("p", "b", 1.0)).collect()]
    assert floor == [None, 2.5, None, None]
    pos = [r[0] for r in df.select(safe_ratio("p", "b")).collect()]
    assert pos == [50.0, 2.5, None, None]
    labels = [r[0] for r in spark.createDataFrame([(1.35,), (1.2,), (0.8,), (0.1,), (None,)], "r double")
              .select(pressure_label("r")).collect()]
    assert labels == ["High", "Elevated", "Typical", "Low", "Unavailable"]


def test_canonical_model_names(spark):
    names = ["XGBoost", " random_forest ", "GBM", "Ridge-Regression", "seasonal naive", "previous_24_hours_naive",
             "temporal_cnn_24h_forecaster", "lstm_24h_forecaster", "my model", "", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(canonical_model("n")).collect()]
    assert got == ["XGBoost", "Random Forest", "Gradient Boosting", "Ridge Regression", "Seasonal Naive",
                   "Seasonal Naive", "Temporal CNN", "LSTM", "my model", None, None]


def test_resolve_fallback_levels(spark):
    feats = spark.createDataFrame([(1, T0, 3, 4), (2, T0, 5, None), (3, T0, 7, 8)],
                                  "zone_id int, timestamp timestamp_ntz, pickup_count long, "
                                  "target_pickup_count_next_hour long")
    raw = spark.createDataFrame([(T0, 1, "xgb", "base", 4.0, 2.0), (T0, 1, "XGBoost", "contextual", 4.0, 4.0),
                                 (T0, 3, "xgboost", "base", 8.0, None), (T0, 2, "ridge", "base", 1.0, 9.0)],
                                PREDICTION_SCHEMA)
    preds = predictions.union_predictions(raw)
    r = {x["zone_id"]: x for x in predictions.resolve_predictions(feats, preds).collect()}
    assert (r[1]["pred"], r[1]["source"]) == (3.0, "model_prediction")
    assert (r[2]["pred"], r[2]["source"]) == (5.0, "pickup_proxy")
    assert (r[3]["pred"], r[3]["source"]) == (8.0, "target_fallback")
    off = {x["zone_id"]: x for x in predictions.resolve_predictions(feats, preds, fallback=False).collect()}
    assert off[3]["pred"] is None and off[3]["source"] == "unavailable"
    unknown = predictions.resolve_predictions(feats, preds, model="Nope", fallback=False)
    assert unknown.where(F.col("pred").isNotNull()).count() == 0


def test_seasonal_naive_fixture(spark):
    ready = spark.createDataFrame([(1, T0, 2, 3), (1, datetime(2024, 3, 1, 1), 4, 7)],
                                  "zone_id int, timestamp timestamp_ntz, target_pickup_count_next_hour long, "
                                  "pickup_count_lag_24 long")
    sp = spark.createDataFrame([(T0, "test"), (datetime(2024, 3, 1, 1), "test")],
                               "timestamp timestamp_ntz, split string")
    got = sorted(r["prediction"] for r in splits.seasonal_naive(ready, sp).collect())
    assert got == [3.0, 7.0]


def _override_frame(spark, base_temp, **overrides):
    cols = ["temperature", "precipitation", "snowfall", "event_intensity_score", "disruption_score",
            "incident_flag", "road_closure_flag"]
    r = {f"r_{c}": overrides.get(c) for c in cols}
    b = {f"b_{c}": 0.0 for c in cols}
    b["b_temperature"] = base_temp
    b["b_precipitation"] = 1.0
    row = {**r, **b}
    schema = ", ".join(f"{k} double" for k in row)
    return spark.createDataFrame([tuple(row.values())], schema)


def _multiplier(df):
    return df.select(scenarios.override_multiplier()).first()[0]


def test_override_multiplier_rules(spark):
    m = _multiplier
    assert abs(m(_override_frame(spark, 20.0)) - 1.0) < 1e-12          # no override, warm
    assert abs(m(_override_frame(spark, 0.0)) - (1 + 0.005 * 5)) < 1e-12  # base 0 counts as 10
    assert abs(m(_override_frame(spark, 20.0, precipitation=3.0)) - 1.12) < 1e-12
    assert abs(m(_override_frame(spark, 20.0, precipitation=0.0)) - 0.92) < 1e-12
    assert m(_override_frame(spark, 20.0, event_intensity_score=100.0)) == 1.8
    assert m(_override_frame(spark, 20.0, precipitation=-100.0)) == 0.5
