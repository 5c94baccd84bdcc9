"""Seeded caps, the month-partitioned panel store and the live-count stream."""

from __future__ import annotations

import os
import shutil
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from zonepulse.operators.sampling import cap_rows_per_group
from zonepulse.sources import sinks
from zonepulse.sources.sinks import PanelStore
from zonepulse.sources.tables import TRIP_SCHEMA, ZONE_LOOKUP_SCHEMA, MissingColumnsError
from zonepulse.streaming import live_counts


def _trip(month, day, hour, pu, fare=10.0, src=None):
    p = datetime(2024, month, day, hour, 5)
    d = datetime(2024, month, day, hour, 25)
    return (1, p, d, 1.0, 2.0, 1.0, "N", pu, 1, 1, fare, 0.5, 0.5, 1.0, 0.0, 0.3, fare + 2.3,
            src or f"raw/trips_2024-{month:02d}.parquet")


def test_cap_rows_per_group_takes_the_lowest_keys(spark):
    """The rows kept are those that a sort of the whole group by the seeded hash would keep."""
    rows = [("large" if i % 4 else None, i // 2) for i in range(12_000)] + [("small", 1)] * 3
    df = spark.createDataFrame(rows, "g string, x int").repartition(5)
    keys: dict = {}
    for g, x, key in df.select("g", "x", F.xxhash64(F.lit(9), "g", "x")).collect():
        keys.setdefault(g, []).append((key, x))
    expected = sorted((str(g), x) for g, found in keys.items() for _, x in sorted(found)[:1_000])
    assert sorted((str(g), x) for g, x in cap_rows_per_group(df, "g", 1_000, seed=9).collect()) == expected
    assert cap_rows_per_group(df.limit(0), "g", 5).count() == 0


def test_cap_rows_per_group_exact_and_stable(spark):
    rows = [("a", i) for i in range(50)] + [("a", 7)] * 5 + [("b", i) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, v long")
    one = cap_rows_per_group(df, "g", 10, seed=3)
    two = cap_rows_per_group(df.repartition(7), "g", 10, seed=3)
    counts = {r["g"]: r["n"] for r in one.groupBy("g").agg(F.count("*").alias("n")).collect()}
    assert counts == {"a": 10, "b": 3}
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, two.collect()))


def _write_source(spark, folder, rows):
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(rows, TRIP_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "taxi_trips.parquet"))
    spark.createDataFrame([(1, "B", "Z1", "S"), (2, "B", "Z2", "S")], ZONE_LOOKUP_SCHEMA).coalesce(1) \
        .write.mode("overwrite").parquet(os.path.join(folder, "taxi_zones.parquet"))


def test_panel_store_refresh_equals_rebuild(spark):
    from zonepulse.operators import cleaning, panel, zones
    from zonepulse.sources.tables import read_table, read_trips
    root = tempfile.mkdtemp(prefix="zonepulse-test-")
    try:
        src = os.path.join(root, "src")
        _write_source(spark, src, [_trip(1, 2, 3, 1), _trip(2, 3, 4, 2), _trip(2, 3, 5, 1)])
        store = PanelStore(spark, os.path.join(root, "store"))
        store.build(src)
        # Corrected February file: a new zone-1 trip changes that zone's medians everywhere.
        _write_source(spark, src, [_trip(1, 2, 3, 1), _trip(2, 3, 4, 2), _trip(2, 3, 5, 1),
                                   _trip(2, 4, 6, 1, fare=50.0)])
        store.refresh(src, ["2024-02"])
        store.refresh(src, ["2024-02"])  # idempotent
        zd = zones.zone_dimension(read_table(spark, src, "taxi_zones"))
        full = panel.dense_panel(panel.zone_hour_aggregate(
            cleaning.clean_trips(cleaning.classify_trips(read_trips(spark, src), zd))), zd)
        got = store.read().select(*full.columns)
        assert got.count() == full.count()
        assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0
        assert got.groupBy("zone_id", "timestamp").count().where("count > 1").count() == 0
    finally:
        shutil.rmtree(root)


def test_stopped_refresh_keeps_every_month(spark, tmp_path):
    src = str(tmp_path / "src")
    _write_source(spark, src, [_trip(1, 2, 3, 1), _trip(2, 3, 4, 2), _trip(3, 3, 5, 1)])
    store = PanelStore(spark, str(tmp_path / "store"))
    store.build(src)
    # A run that stopped after its aggregate of one month: no panel was written.
    spark.read.parquet(f"{store.versions.latest()}/aggregate").where("month = '2024-02'").write.parquet(
        f"{store.versions.next()}/aggregate")
    months = lambda: {r["m"] for r in store.read().select(F.month("timestamp").alias("m")).distinct().collect()}
    assert months() == {1, 2, 3}
    # March has no trip left after its correction.
    _write_source(spark, src, [_trip(1, 2, 3, 1), _trip(2, 3, 4, 2)])
    store.refresh(src, ["2024-03"])
    assert months() == {1, 2} and store.versions.latest().endswith("v3")


def test_stopped_preparation_is_run_again(spark, tmp_path, data_root, monkeypatch):
    src, write = f"{data_root}/sf0.001", sinks.write_table

    def stops(df, path, *args, **kwargs):
        if path.endswith("zone_hour_context"):
            raise KeyboardInterrupt
        return write(df, path, *args, **kwargs)

    monkeypatch.setattr(sinks, "write_table", stops)
    with pytest.raises(KeyboardInterrupt):
        sinks.prepare_dataset(spark, src, str(tmp_path))
    monkeypatch.undo()
    report = {r["dataset"]: r for r in sinks.prepare_dataset(spark, src, str(tmp_path)).collect()}
    assert set(report) == {"clean_trips", "trip_cleaning_audit", "zone_hour_panel", "weather_context", "zone_hour_context", "feature_table"}
    target = sinks.Versions(spark, str(tmp_path), "manifest").latest()
    for name, r in report.items():
        assert spark.read.parquet(f"{target}/{name}").count() == r["rows"] > 0
    assert report["zone_hour_panel"]["rows"] == report["zone_hour_context"]["rows"]
    assert spark.read.parquet(f"{target}/rejected_trips").count() > 0
    # The same inputs again change nothing.
    assert {r["dataset"]: r for r in sinks.prepare_dataset(spark, src, str(tmp_path)).collect()} == report
    assert sinks.Versions(spark, str(tmp_path), "manifest").latest() == target


def test_preparation_needs_every_required_column(spark, tmp_path):
    src = tmp_path / "src"
    _write_source(spark, str(src), [_trip(1, 2, 3, 1)])
    trips = spark.read.parquet(f"{src}/taxi_trips.parquet").drop("fare_amount")
    trips.write.parquet(f"{tmp_path}/less/taxi_trips.parquet")
    with pytest.raises(MissingColumnsError):
        sinks.prepare_dataset(spark, f"{tmp_path}/less", f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def _land_file(rows, path):
    """Write rows as one landed Parquet file (as monthly trip files arrive)."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    cols = list(zip(*rows))
    arrays = []
    for f, values in zip(TRIP_SCHEMA.fields, cols):
        t = {"IntegerType()": pa.int32(), "LongType()": pa.int64(), "DoubleType()": pa.float64(),
             "StringType()": pa.string(), "TimestampNTZType()": pa.timestamp("us")}[str(f.dataType)]
        arrays.append(pa.array(list(values), type=t))
    pq.write_table(pa.Table.from_arrays(arrays, names=[f.name for f in TRIP_SCHEMA.fields]), path)


def test_live_counts_restart_and_late_rows(spark):
    root = tempfile.mkdtemp(prefix="zonepulse-test-")
    try:
        src = os.path.join(root, "incoming")
        os.makedirs(src)
        first = [_trip(1, 2, 3, 1), _trip(1, 2, 3, 1), _trip(1, 2, 4, 2, fare=float("nan"))]
        _land_file(first, os.path.join(src, "taxi_trips_a.parquet"))
        out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
        live_counts.run_live_counts(spark, src, out, ckpt)
        # Late rows for an earlier hour arrive in a new file; the stream restarts.
        late = [_trip(1, 2, 3, 1, fare=5.0), (1, None, None, 1.0, 1.0, 1.0, "N", 1, 1, 1, 1.0, 0.0, 0.0, 0.0,
                                                0.0, 0.0, 1.0, "x")]
        _land_file(late, os.path.join(src, "taxi_trips_b.parquet"))
        live_counts.run_live_counts(spark, src, out, ckpt)
        live_counts.run_live_counts(spark, src, out, ckpt)  # nothing new: no double counting
        got = {(r["timestamp"].hour, r["zone_id"]): (r["trips"], r["fare_sum"])
               for r in live_counts.read_live_counts(spark, out).collect()}
        assert got == {(3, 1): (3, 25.0), (4, 2): (1, 0.0)}
    finally:
        shutil.rmtree(root)


def test_live_counts_with_lateness_bound(spark):
    root = tempfile.mkdtemp(prefix="zonepulse-test-")
    try:
        src = os.path.join(root, "incoming")
        os.makedirs(src)
        _land_file([_trip(1, 2, 3, 1), _trip(1, 2, 10, 1)], os.path.join(src, "taxi_trips_a.parquet"))
        out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
        live_counts.run_live_counts(spark, src, out, ckpt, allowed_lateness="2 hours")
        # With the watermark at 08:00, a record for 03:00 is too late; one for 09:00 still counts.
        _land_file([_trip(1, 2, 3, 1), _trip(1, 2, 9, 1)], os.path.join(src, "taxi_trips_b.parquet"))
        live_counts.run_live_counts(spark, src, out, ckpt, allowed_lateness="2 hours")
        got = {(r["timestamp"].hour, r["zone_id"]): r["trips"]
               for r in live_counts.read_live_counts(spark, out).collect()}
        assert got == {(3, 1): 1, (9, 1): 1, (10, 1): 1}
    finally:
        shutil.rmtree(root)


def test_surge_alerts_do_not_depend_on_the_order_of_arrival(spark, tmp_path):
    # One trip an hour on one day, then three at 01:00 and two at 05:00 the next day; late trips raise the day before.
    day = [_trip(1, 2, h, 1) for h in range(24)]
    surge = [_trip(1, 3, 1, 1)] * 3 + [_trip(1, 3, 5, 1)] * 2
    late = [_trip(1, 2, 20, 1)] * 20
    found = []
    for name, files in {"late": [day, surge, late], "first": [late + surge, day]}.items():
        src, out, seen = tmp_path / name, str(tmp_path / name / "out"), []
        src.mkdir()
        for i, rows in enumerate(files):
            _land_file(rows, str(src / f"taxi_trips_{i}.parquet"))
            live_counts.run_live_counts(spark, str(src), out, str(src / "ckpt"))
            alerts = live_counts.surge_alerts(live_counts.read_live_counts(spark, out)).where("timestamp >= '2024-01-03'")
            seen.append({(r["timestamp"].hour, r["trips"], r["previous"]) for r in alerts.collect()})
        found.append(seen)
    assert found[0][1] == {(1, 3, 23), (5, 2, 22)}
    assert found[0][2] == found[1][1] == {(1, 3, 43)}
