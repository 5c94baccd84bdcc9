"""Weather gap filling, point-in-polygon mapping, incidents and calendars."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from zonepulse.operators import calendars, context, incidents, ordering, spatial, weather
from zonepulse.sources.tables import COLLISION_SCHEMA, EVENT_SCHEMA, CLOSURE_SCHEMA, WEATHER_SCHEMA

START = datetime(2024, 1, 31, 20, 0)


def test_interpolation_by_position_across_buckets(spark):
    vals = [None, 1.0, None, None, 4.0, None]
    rows = [(START + timedelta(hours=i), v) for i, v in enumerate(vals)]  # spans a month boundary
    df = spark.createDataFrame(rows, "timestamp timestamp_ntz, v double")
    out = [r["v"] for r in ordering.interpolate_by_position(df, "timestamp", ["v"]).orderBy("timestamp").collect()]
    assert out == [1.0, 1.0, 2.0, 3.0, 4.0, 4.0]
    empty = spark.createDataFrame([(START, None)], "timestamp timestamp_ntz, v double")
    assert ordering.interpolate_by_position(empty, "timestamp", ["v"]).first()["v"] == 0.0


def test_weather_hourly_rules(spark):
    rows = [("2024-01-01T10:00", 1.0, None, None, 10.0, 50.0, 3.0),
            ("2024-01-01T10:30", 3.0, None, 0.5, 20.0, 70.0, None),
            ("2024-01-01T11:00", None, 5.0, None, None, None, 61.0),
            ("2024-01-01T13:00", 7.0, 0.0, 0.0, 10.0, 50.0, 95.0)]
    df = spark.createDataFrame(rows, WEATHER_SCHEMA)
    out = {r["timestamp"].hour: r for r in weather.weather_context(df).collect()}
    assert set(out) == {10, 11, 13}                       # absent hours are not created
    assert out[10]["temperature"] == 2.0 and out[10]["precipitation"] == 0.0 and out[10]["snowfall"] == 0.5
    assert out[10]["weather_code"] == 3.0 and out[10]["weather_category"] == "cloudy"
    assert out[11]["temperature"] == 4.5                  # interpolated by position between 2 and 7
    assert out[11]["precipitation"] == 5.0 and out[11]["weather_category"] == "light_rain"
    assert out[13]["weather_category"] == "storm"


def _square(x0, y0, s):
    return [{"x": x0, "y": y0}, {"x": x0 + s, "y": y0}, {"x": x0 + s, "y": y0 + s}, {"x": x0, "y": y0 + s},
            {"x": x0, "y": y0}]


def _brute(px, py, rings):
    odd = 0
    for ring in rings:
        inside = False
        for a, b in zip(ring[:-1], ring[1:]):
            x1, y1, x2, y2 = a["x"], a["y"], b["x"], b["y"]
            cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
            if cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
                return False
            if (y1 > py) != (y2 > py) and px < x1 + ((py - y1) * (x2 - x1)) / (y2 - y1):
                inside = not inside
        odd += inside
    return odd % 2 == 1


def test_point_in_polygon_matches_brute_force(spark):
    concave = [[{"x": 0.0, "y": 0.0}, {"x": 0.04, "y": 0.0}, {"x": 0.04, "y": 0.04}, {"x": 0.02, "y": 0.01},
                {"x": 0.0, "y": 0.04}, {"x": 0.0, "y": 0.0}]]
    holed = [_square(0.1, 0.0, 0.05), _square(0.12, 0.02, 0.01)]   # outer ring with a hole
    island = [_square(0.121, 0.021, 0.005)]                         # another zone inside the hole
    shapes = [(1, "a", "b", concave), (2, "c", "b", holed), (3, "d", "b", island)]
    sdf = spark.createDataFrame(shapes, "zone_id int, zone_name string, borough string, "
                                        "rings array<array<struct<x:double,y:double>>>")
    rnd = random.Random(7)
    pts = [(i, rnd.uniform(-0.01, 0.16), rnd.uniform(-0.01, 0.06)) for i in range(400)]
    pts += [(1000, 0.0, 0.0), (1001, 0.02, 0.0), (1002, 0.1, 0.03), (1003, 0.12, 0.025),
            (1004, None, 0.01), (1005, 0.1235, 0.0235)]            # vertices, edges, NULL, island
    pdf = spark.createDataFrame(pts, "id long, longitude double, latitude double")
    got = {r["id"]: r["zone_id"] for r in spatial.assign_zone(pdf, sdf, cell=0.01).collect()}
    for i, x, y in pts:
        want = None
        if x is not None and y is not None:
            hits = [z for z, _, _, rings in shapes if _brute(x, y, rings)]
            want = min(hits) if hits else None
        assert got[i] == want, (i, x, y, got[i], want)
    assert got[1005] == 3 and got[1000] is None and got[1002] is None


def test_collision_hours_and_unmapped_rule(spark):
    rows = [(1, "2024-01-01T00:00:00.000", "9:05", None, 0.005, 0.005, 1, 0),
            (2, "2024-01-01T00:00:00.000", " 09:59 ", None, 5.0, 5.0, 0, 1),     # outside every zone
            (3, "2024-01-01T00:00:00.000", "24:10", None, None, None, None, None),  # bad clock: midnight
            (4, "bad", "9:00", None, 0.005, 0.005, 0, 0),                        # no date: dropped
            (5, "2024-01-01T00:00:00.000", "noon", None, 5.0, 5.0, 0, 0)]         # hour with unmapped only
    coll = spark.createDataFrame(rows, COLLISION_SCHEMA)
    shapes = spark.createDataFrame([(1, "a", "b", [_square(0.0, 0.0, 0.01)])],
                                   "zone_id int, zone_name string, borough string, "
                                   "rings array<array<struct<x:double,y:double>>>")
    m = {r["collision_id"]: r for r in incidents.mapped_collisions(coll, shapes).collect()}
    assert set(m) == {1, 2, 3, 5}
    assert m[1]["timestamp"] == datetime(2024, 1, 1, 9) and m[1]["zone_id"] == 1 and m[1]["intensity"] == 2.0
    assert m[2]["timestamp"] == datetime(2024, 1, 1, 9) and m[2]["zone_id"] is None and m[2]["intensity"] == 4.0
    assert m[3]["timestamp"] == datetime(2024, 1, 1, 0) and m[3]["intensity"] == 1.0
    hourly = incidents.incident_hourly(incidents.mapped_collisions(coll, shapes))
    keys = spark.createDataFrame([(z, datetime(2024, 1, 1, h)) for z in (1, 2) for h in (0, 9)],
                                 "zone_id int, timestamp timestamp_ntz")
    ctx = {(r["zone_id"], r["timestamp"].hour): r for r in incidents.incident_context(keys, hourly).collect()}
    assert (ctx[(1, 9)]["zone_incident_count"], ctx[(1, 9)]["citywide_incident_count"]) == (1, 1)
    assert ctx[(1, 9)]["incident_intensity"] == 6.0
    assert (ctx[(2, 9)]["zone_incident_count"], ctx[(2, 9)]["citywide_incident_count"], ctx[(2, 9)]["incident_flag"]) == (0, 0, 0)
    assert ctx[(2, 0)]["citywide_incident_count"] == 2 and ctx[(2, 0)]["incident_flag"] == 1


def test_calendar_hours_and_context(spark):
    ev = spark.createDataFrame([
        ("2024-01-01 10:15", "2024-01-01 11:10", 1, "e", 2.0),
        ("2024-01-01 11:00", "2024-01-01 11:00", 1, "f", 0.0),     # zero counts as 1
        ("2024-01-01 12:00", "2024-01-01 11:00", 1, "g", 5.0),     # reversed: ignored
        ("2024-01-01 10:00", "TBD", 1, "h", 5.0),                  # unparseable end
        ("2024-01-01 12:00", "2024-01-01 12:00", None, "i", None),  # citywide, NULL as 0
    ], EVENT_SCHEMA)
    cl = spark.createDataFrame([("2024-01-01 10:00", "2024-01-01 10:00", 2, "c", 3.0)], CLOSURE_SCHEMA)
    hours = calendars.calendar_hours(ev, cl)
    e1 = sorted(r["timestamp"].hour for r in hours.where("source = 'event' AND value = 2.0").collect())
    assert e1 == [10, 11, 12]
    keys = spark.createDataFrame([(z, datetime(2024, 1, 1, h)) for z in (1, 2) for h in (10, 11, 12)],
                                 "zone_id int, timestamp timestamp_ntz")
    c = {(r["zone_id"], r["timestamp"].hour): r for r in calendars.calendar_context(keys, hours).collect()}
    assert c[(1, 11)]["event_intensity"] == 3.0 and c[(1, 11)]["event_active"] == 1
    assert c[(2, 12)]["event_active"] == 1 and c[(2, 12)]["event_intensity"] == 0.0
    assert c[(2, 10)]["road_closure_flag"] == 1 and c[(2, 10)]["event_active"] == 0
    assert len(c) == 6


def test_zone_hour_context_defaults(spark):
    inc = spark.createDataFrame([(1, datetime(2024, 1, 1, 0), 0, 2, 3.0, 1)],
                                "zone_id int, timestamp timestamp_ntz, zone_incident_count long, "
                                "citywide_incident_count long, incident_intensity double, incident_flag int")
    cal = spark.createDataFrame([(1, datetime(2024, 1, 1, 0), 1, 1.5, 0)],
                                "zone_id int, timestamp timestamp_ntz, event_active int, event_intensity double, "
                                "road_closure_flag int")
    wx = spark.createDataFrame([], "timestamp timestamp_ntz, temperature double, precipitation double, "
                                   "snowfall double, wind_speed double, humidity double, weather_code double, "
                                   "weather_category string")
    r = context.zone_hour_context(inc, cal, wx).first()
    assert r["weather_available"] == 0 and r["weather_category"] == "unknown" and r["temperature"] == 0.0
    assert r["event_intensity_score"] == 4.5 and r["disruption_score"] == 5.5
    assert r["event_flag"] == 1 and r["road_disruption_flag"] == 1 and r["event_mapping_quality"] == "citywide"
