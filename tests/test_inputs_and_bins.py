"""Bin edges, trip folders, dated parent folders, and unseen categories."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from zonepulse.operators.modeling import encoded_feature_names, encoder_stages
from zonepulse.operators.profiling import histogram, numeric_profile, quantiles
from zonepulse.plans.jobs import scan_month_range
from zonepulse.sources.tables import TRIP_SCHEMA, read_trips
from zonepulse.streaming.live_counts import read_live_counts, run_live_counts


def test_histogram_counts_agree_with_its_edges(spark):
    values = [-13.1 + 0.7 * i for i in range(61)]
    bins = histogram(spark.createDataFrame([(v,) for v in values], "x double"), "t", 30).orderBy("bin").collect()
    for b in bins:
        last = b["bin"] == 29
        assert b["count"] == sum(b["lo_edge"] <= v and (v < b["hi_edge"] or last) for v in values)


def test_trips_as_a_folder_of_files(spark, tmp_path):
    folder = tmp_path / "drop-2025-06-01"
    trips = spark.range(20).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in TRIP_SCHEMA if f.name not in (
        "tpep_pickup_datetime", "PULocationID", "source_file")], F.lit(datetime(2024, 1, 1, 5)).cast("timestamp_ntz")
        .alias("tpep_pickup_datetime"), F.lit(3).alias("PULocationID"))
    trips.repartition(4).write.parquet(str(folder / "taxi_trips.parquet"))
    assert "2025-06" not in read_trips(spark, str(folder)).first()["source_file"]
    run_live_counts(spark, str(folder), str(tmp_path / "out"), str(tmp_path / "state"))
    assert [r["trips"] for r in read_live_counts(spark, str(tmp_path / "out")).collect()] == [20]


def test_month_range_reads_only_its_files(spark, tmp_path):
    folder = tmp_path / "taxi_trips.parquet"
    folder.mkdir()
    columns = [f for f in TRIP_SCHEMA if f.name != "source_file"]
    for month in ("2024-01", "2024-02", "2024-07"):
        spark.range(3).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in columns]).coalesce(1).write.parquet(
            str(tmp_path / month))
        next((tmp_path / month).glob("*.parquet")).rename(folder / f"trips_{month}.parquet")
    trips = scan_month_range(spark, str(tmp_path))
    # Made-up damage to the file outside the range: reading it would fail.
    (folder / "trips_2024-07.parquet").write_bytes(b"damaged")
    assert {(r["file_month"], r["count"]) for r in trips.groupBy("file_month").count().collect()} == {
        ("2024-01", 3), ("2024-02", 3)}


def test_unseen_category_encodes_to_zeros_and_names_fit_the_vector(spark):
    rows = spark.createDataFrame([(1.0, "x"), (2.0, "y"), (3.0, "y")], "n double, c string")
    model = Pipeline(stages=encoder_stages(rows, ["n"], ["c"])).fit(rows)
    names = [n for n, _ in encoded_feature_names(model, ["n"], ["c"])]
    vector = lambda c: list(model.transform(spark.createDataFrame([(2.0, c)], "n double, c string")).first()["features"])
    assert names == ["n", "c=x", "c=y"]
    assert vector("x") == [0.0, 1.0, 0.0] and vector("y") == [0.0, 0.0, 1.0] and vector("z") == [0.0, 0.0, 0.0]


def test_quantiles_equal_sorted_values(spark):
    rng = np.random.default_rng(2)
    spread = [float(x) for x in np.round(rng.normal(0, 50, 997) ** 3, 2)]
    rows = [(x, float(i % 3), None) for i, x in enumerate(spread)] + [(None, 7.0, None)] * 4
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(6)
    shares = [0.0, 0.01, 0.25, 0.5, 0.75, 1.0]
    found = {(r["column"], r["share"]): r["value"] for r in quantiles(df, ["a", "b", "c"], shares).collect()}
    wanted = {"a": spread, "b": [r[1] for r in rows]}
    assert found == {(c, s): pytest.approx(np.quantile(v, s)) for c, v in wanted.items() for s in shares}
    empty = {r["column"]: r["p50"] for r in numeric_profile(df, ["a", "c"]).collect()}
    assert empty == {"a": pytest.approx(np.median(spread)), "c": None}
