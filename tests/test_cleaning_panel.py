"""Trip cleaning, aggregation and the dense panel on small built inputs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from zonepulse.operators import cleaning, panel, profiling, repeats, zones
from zonepulse.sources.tables import TRIP_SCHEMA, ZONE_LOOKUP_SCHEMA

NAN = float("nan")


def trip(pickup, dropoff, pu=1, do=2, dist=1.2, fare=10.0, total=13.3, pax=1.0, vendor=1,
         src="raw/trips_2024-01.parquet"):
    return (vendor, pickup, dropoff, pax, dist, 1.0, "N", pu, do, 1, fare, 0.5, 0.5, 2.0, 0.0, 0.3, total, src)


def zones_df(spark):
    return zones.zone_dimension(spark.createDataFrame(
        [(1, "Manhattan", "Zone A", "Yellow Zone"), (2, "Queens", "Zone B", "Yellow Zone")], ZONE_LOOKUP_SCHEMA))


def t(h, m):
    return datetime(2024, 1, 1, h, m)


def reference_trips(spark):
    rows = [trip(t(8, 5), t(8, 20), 1, 2, 1.2, 10.0, 13.3, 1.0),
            trip(t(8, 35), t(8, 50), 1, 2, 2.0, 13.0, 16.3, 2.0),
            trip(t(9, 10), t(9, 24), 2, 1, 1.1, 9.0, 9.8, 1.0)]
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def test_reference_pipeline_fixture(spark):
    z = zones_df(spark)
    clean = cleaning.clean_trips(cleaning.classify_trips(reference_trips(spark), z))
    assert clean.count() == 3
    agg = panel.zone_hour_aggregate(clean)
    assert agg.count() == 2
    assert agg.agg(F.sum("pickup_count")).first()[0] == 3
    p = panel.dense_panel(agg, z)
    rows = {(r["zone_id"], r["timestamp"].hour): r for r in p.collect()}
    assert len(rows) == 4
    r = rows[(1, 8)]
    assert r["pickup_count"] == 2
    assert abs(r["mean_trip_distance"] - 1.6) < 1e-9
    assert abs(r["mean_total_amount"] - 14.8) < 1e-9
    assert abs(r["mean_fare_amount"] - 11.5) < 1e-9
    assert abs(r["mean_duration_minutes"] - 15) < 1e-9 and abs(r["median_duration_minutes"] - 15) < 1e-9
    assert abs(r["mean_passenger_count"] - 1.5) < 1e-9 and r["unique_dropoff_zones"] == 1
    r9 = rows[(1, 9)]
    assert r9["pickup_count"] == 0 and abs(r9["mean_trip_distance"] - 1.6) < 1e-9
    assert r9["borough"] == "Manhattan"


def test_rules_bounds_and_audit(spark):
    # Made-up trips, each exercising one cleaning edge.
    rows = [
        trip(t(8, 0), t(8, 1)),                         # exactly 1 minute: kept
        trip(t(8, 0), t(11, 0)),                        # exactly 180 minutes: kept
        trip(t(8, 0), t(8, 0)),                         # 0 minutes: duration_low
        trip(t(9, 0), t(9, 10), dist=None),             # NULL distance passes
        trip(t(9, 0), t(9, 11), dist=NAN),              # NaN distance counts as NULL
        trip(t(9, 0), t(9, 12), dist=0.05, fare=500.0, total=600.0, pax=6.0),  # all bounds inclusive
        trip(t(9, 0), t(9, 13), pax=None),              # NULL passengers: dropped
        trip(t(9, 0), t(9, 14), fare=NAN),              # NaN fare: dropped
        trip(t(9, 0), t(9, 15), fare=-1.0, total=700.0),  # two rules at once
        trip(t(9, 0), t(9, 16), src="raw/trips_2024-02.parquet"),  # wrong month
        trip(t(9, 0), t(9, 17), pu=99),                 # unknown zone
        trip(t(9, 0), t(9, 18), pu=None),               # missing zone
        trip(None, t(9, 19)),                           # missing time
        trip(t(9, 0), t(9, 20)), trip(t(9, 0), t(9, 20)),  # duplicate pair
    ]
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    c = cleaning.classify_trips(df, zones_df(spark))
    clean = cleaning.clean_trips(c)
    assert clean.count() == 6
    nan_row = clean.where(F.col("trip_duration_minutes") == 11).first()
    assert nan_row["trip_distance"] is None
    audit = {(r["measure"], r["name"]): r for r in cleaning.cleaning_audit(c).collect()}
    assert audit[("stage", "missing_timestamp")]["rows_dropped"] == 1
    assert audit[("stage", "duplicate")]["rows_dropped"] == 1
    assert audit[("stage", "source_month")]["rows_dropped"] == 1
    assert audit[("stage", "outlier")]["rows_dropped"] == 5
    assert audit[("stage", "unknown_zone")]["rows_dropped"] == 1
    assert audit[("stage", "unknown_zone")]["rows_out"] == 6
    assert audit[("rule", "fare")]["rows_dropped"] == 2
    assert audit[("rule", "total")]["rows_dropped"] == 1
    assert audit[("rule", "passengers")]["rows_dropped"] == 1
    assert audit[("rule", "missing_zone")]["rows_dropped"] == 1
    for st in cleaning.STAGES:
        r = audit[("stage", st)]
        assert r["rows_in"] - r["rows_dropped"] == r["rows_out"]
    rejected = cleaning.rejected_trips(c).agg(F.sum("rows")).first()[0]
    assert rejected == 15 - 6


def test_zone_dimension_keeps_placeholders_and_drops_repeats(spark):
    lookup = spark.createDataFrame(
        [(1, "A", "x", "s"), (1, "A", "x", "s"), (None, "B", "y", "s"), (264, "Unknown", None, None),
         (265, None, "Outside of Service Area", None)], ZONE_LOOKUP_SCHEMA)
    z = zones.zone_dimension(lookup)
    assert sorted(r["zone_id"] for r in z.collect()) == [1, 264, 265]
    flags = {r["zone_id"]: r for r in zones.reportable_zones(z).collect()}
    assert flags[1]["catalogue"] and flags[1]["ranking"] and flags[1]["catalogue_order"] == 1
    assert not flags[264]["catalogue"] and not flags[265]["catalogue"]


def test_distinct_rows_shuffle_only_what_may_repeat(spark):
    """Copies are counted as in one grouping over all columns, whose rows are then not all shuffled."""
    rows = [(None, None, "a"), (None, None, "a"), (NAN, 1, ""), (NAN, 1, ""), (0.0, 1, None), (-0.0, 1, None), (None, None, "b")]
    rows = spark.createDataFrame(rows + [(float(i), i, "c") for i in range(5000)], "x double, y int, z string")
    expected = sorted(map(repr, rows.groupBy("x", "y", "z").count().collect()))
    for most in (1000, 2):
        found = repeats.distinct_rows(rows, "count", most)
        assert sorted(map(repr, found.collect())) == expected
    grouped = repeats.distinct_rows(rows).where("copies > 1")
    assert grouped.count() == 3 and "_row_hash" in grouped._jdf.queryExecution().optimizedPlan().toString()
    profile = profiling.dataset_profile("made up", rows)
    assert tuple(profile.first()) == ("made up", 5007, 3, 3)
    assert "_row_hash" in profile._jdf.queryExecution().optimizedPlan().toString()
