"""Delivery-format readers give back exactly the Parquet tables: each test
writes a sample table in its delivery format and reads it back."""

from __future__ import annotations

import csv
import json
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from zonepulse.sources import landed
from zonepulse.sources.tables import read_table


@pytest.fixture()
def scratch():
    d = tempfile.mkdtemp(prefix="zonepulse-landed-")
    yield d
    shutil.rmtree(d)


def _rows(data_root, name):
    return pq.read_table(os.path.join(data_root, "sf0.001", f"{name}.parquet")).to_pylist()


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _write_csv(path, header, rows, none_as=""):
    # Strings are quoted, so an empty string stays distinct from a missing value.
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_NONNUMERIC)
        fh.write(",".join(header) + "\n")
        for r in rows:
            w.writerow([none_as if v is None else v for v in r])


def test_zone_lookup_csv(spark, data_root, scratch):
    rows = _rows(data_root, "taxi_zones")
    path = os.path.join(scratch, "taxi_zone_lookup.csv")
    with open(path, "w", newline="", encoding="utf-8") as fh:
        fh.write(' LocationID ,Borough, Zone ,service_zone\n')
        w = csv.writer(fh)
        for r in rows:
            w.writerow(["N/A" if r[k] is None else r[k] for k in ("LocationID", "Borough", "Zone", "service_zone")])
    got = landed.read_zone_lookup_csv(spark, path)
    _same(got, read_table(spark, os.path.join(data_root, "sf0.001"), "taxi_zones"))


def test_weather_json_and_csv(spark, data_root, scratch):
    rows = _rows(data_root, "weather_readings")
    half = len(rows) // 2
    os.makedirs(os.path.join(scratch, "json"))
    for i, part in enumerate((rows[:half], rows[half:])):
        doc = {"latitude": 40.7, "hourly": {"time": [r["time"] for r in part]}}
        for v in landed.WEATHER_VARIABLES:
            doc["hourly"][v] = [r[v] for r in part]
        with open(os.path.join(scratch, "json", f"weather_{i}.json"), "w") as fh:
            json.dump(doc, fh, indent=1)
    expected = read_table(spark, os.path.join(data_root, "sf0.001"), "weather_readings")
    _same(landed.read_weather_json(spark, os.path.join(scratch, "json")), expected)
    cols = ["time", *landed.WEATHER_VARIABLES, "visibility"]
    path = os.path.join(scratch, "weather.csv")
    _write_csv(path, cols, [[r[c] for c in cols] for r in rows])
    _same(landed.read_weather_csv(spark, path), expected)


def test_collisions_csv_with_spaced_headers(spark, data_root, scratch):
    rows = _rows(data_root, "collisions")
    cols = ["collision_id", "crash_date", "crash_time", "borough", "latitude", "longitude",
            "number_of_persons_injured", "number_of_persons_killed"]
    header = [f'"{c.upper().replace("_", " ")}"' for c in cols]
    path = os.path.join(scratch, "collisions.csv")
    _write_csv(path, header, [[r[c] for c in cols] for r in rows])
    expected = read_table(spark, os.path.join(data_root, "sf0.001"), "collisions")
    _same(landed.read_collisions_csv(spark, path), expected)
    jan = landed.read_collisions_csv(spark, path, "2024-01-01", "2024-01-31")
    _same(jan, expected.where("substring(crash_date, 1, 10) BETWEEN '2024-01-01' AND '2024-01-31'"))
    assert landed.read_collisions_csv(spark, os.path.join(scratch, "none.csv")).count() == 0


def test_zone_shapes_geojson(spark, data_root, scratch):
    rows = _rows(data_root, "zone_shapes")
    features = []
    for i, r in enumerate(rows):
        key = ("LocationID", "zone_id", "OBJECTID")[i % 3]
        rings = [[[p["x"], p["y"]] for p in ring] for ring in r["rings"]]
        if len(rings) > 1 and i % 2:
            geometry = {"type": "MultiPolygon", "coordinates": [[ring] for ring in rings]}
        else:
            geometry = {"type": "Polygon", "coordinates": rings}
        features.append({"type": "Feature", "geometry": geometry,
                         "properties": {key: r["zone_id"], "zone": r["zone_name"], "borough": r["borough"]}})
    path = os.path.join(scratch, "zones.geojson")
    with open(path, "w") as fh:
        json.dump({"type": "FeatureCollection", "features": features}, fh)
    got = landed.read_zone_shapes_geojson(spark, path)
    _same(got, read_table(spark, os.path.join(data_root, "sf0.001"), "zone_shapes"))


def test_jobs_run_on_delivered_files(spark, data_root, scratch):
    from zonepulse.plans import jobs
    src = os.path.join(data_root, "sf0.001")
    for t in ("taxi_trips", "city_events", "road_closures", "model_predictions"):
        os.symlink(os.path.join(src, f"{t}.parquet"), os.path.join(scratch, f"{t}.parquet"))
    rows = _rows(data_root, "taxi_zones")
    with open(os.path.join(scratch, "taxi_zones.csv"), "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh)
        w.writerow(["LocationID", "Borough", "Zone", "service_zone"])
        for r in rows:
            w.writerow(["N/A" if r[k] is None else r[k] for k in ("LocationID", "Borough", "Zone", "service_zone")])
    got = jobs.zone_dimension(spark, scratch)
    _same(got, jobs.zone_dimension(spark, src))
