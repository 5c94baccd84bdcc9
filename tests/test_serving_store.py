"""The serving table takes the first usable store and fills zone attributes."""

from datetime import datetime

from zonepulse.sources.serving_store import serving_table


def test_first_usable_store(spark, tmp_path):
    t = datetime(2024, 1, 5, 8)
    paths = {n: str(tmp_path / n) for n in ("absent", "narrow", "features")}
    spark.createDataFrame([(t, 1, 3)], "timestamp timestamp_ntz, zone_id int, pickup_count long").write.parquet(paths["narrow"])
    spark.createDataFrame(
        [(t, 7, 4, 2.0, 5, "Made-up Zone"), (t, 9, 0, 0.5, 2, None)],
        "hour_start timestamp_ntz, PULocationID int, pickup_count long, pickup_count_roll_mean_24 double, "
        "target_pickup_count_next_hour long, Zone string").write.parquet(paths["features"])
    zones = spark.createDataFrame([(7, "Seven", "East", "Yellow"), (9, "Nine", "West", "Boro")],
                                  "zone_id int, zone_name string, borough string, service_zone string")
    rows = {r["zone_id"]: r for r in serving_table(spark, paths, zones).collect()}
    assert {k: (r["zone_name"], r["borough"], r["source"], r["timestamp"]) for k, r in rows.items()} == {
        7: ("Made-up Zone", "East", "features", t), 9: ("Nine", "West", "features", t)}
    assert serving_table(spark, {"narrow": paths["narrow"]}, zones).count() == 0
