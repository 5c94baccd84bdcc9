"""Readers of inputs in the formats they are delivered in.

The zone lookup arrives as CSV, hourly weather as a JSON document whose
``hourly`` object holds one array per variable (or as CSV), collisions as
CSV with spaced, upper-case headers, and zone polygons as GeoJSON. Each
reader returns the columns and types of the Parquet table of the same name
(``sources.tables``), so every job runs unchanged on either. All parsing is
Spark's: CSV and JSON readers with declared schemas, ``inline`` of zipped
arrays and ``from_json`` of polygon coordinates.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonepulse.sources.tables import (COLLISION_SCHEMA, WEATHER_SCHEMA, ZONE_LOOKUP_SCHEMA, ZONE_SHAPE_SCHEMA,
                                      MissingColumnsError)

WEATHER_VARIABLES = ["temperature_2m", "precipitation", "snowfall", "wind_speed_10m", "relative_humidity_2m",
                     "weather_code"]


def _typed(df: DataFrame, schema: T.StructType, required: list[str], path: str) -> DataFrame:
    """Select ``schema`` from string-typed columns: ``try_cast`` each present
    column, NULL for absent optional ones, an error for absent required ones."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{path}: missing required columns {missing}")
    cols = []
    for f in schema.fields:
        if f.name not in df.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, (T.IntegerType, T.LongType)):
            # Whole numbers may be written as 12 or 12.0.
            cols.append(F.col(f"`{f.name}`").try_cast("double").try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _csv(spark: SparkSession, path: str, null_value: str | None = None) -> DataFrame:
    reader = spark.read.option("header", True).option("inferSchema", False).option("mode", "PERMISSIVE")
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def read_zone_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Zone lookup CSV: headers trimmed, ``N/A`` read as missing."""
    raw = _csv(spark, path, null_value="N/A")
    raw = raw.toDF(*[c.strip() for c in raw.columns])
    return _typed(raw, ZONE_LOOKUP_SCHEMA, ["LocationID", "Borough", "Zone", "service_zone"], path)


def read_weather_json(spark: SparkSession, path: str) -> DataFrame:
    """Weather documents whose ``hourly`` object holds parallel arrays
    (``time`` and one array per variable); one row per reading. A variable
    missing from a document is NULL for its readings."""
    hourly = T.StructType([T.StructField("time", T.ArrayType(T.StringType()))]
                          + [T.StructField(v, T.ArrayType(T.DoubleType())) for v in WEATHER_VARIABLES])
    doc = spark.read.schema(T.StructType([T.StructField("hourly", hourly)])).option("multiLine", True).json(path)
    n = F.size("hourly.time")
    arrays = [F.col("hourly.time").alias("time")] + [
        F.coalesce(F.col(f"hourly.{v}"), F.array_repeat(F.lit(None).cast("double"), n)).alias(v)
        for v in WEATHER_VARIABLES]
    rows = doc.where(F.col("hourly.time").isNotNull()).select(F.inline(F.arrays_zip(*arrays)))
    return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in WEATHER_SCHEMA.fields])


def read_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Hourly weather CSV with the variable names as headers."""
    raw = _csv(spark, path)
    raw = raw.toDF(*[c.strip() for c in raw.columns])
    return _typed(raw, WEATHER_SCHEMA, ["time"], path)


def snake_case(name: str) -> str:
    """``" CRASH DATE "`` -> ``crash_date``."""
    return re.sub(r"\s+", "_", name.strip().lower())


def read_collisions_csv(spark: SparkSession, path: str, start: str | None = None,
                        end: str | None = None) -> DataFrame:
    """Collision CSV with headers in any case and spacing; keeps the eight
    collision columns and, given ``start`` / ``end`` (``YYYY-MM-DD``), the
    crash dates in that inclusive range. A path with no files is an empty
    table, as a calendar window with no collisions is."""
    try:
        raw = _csv(spark, path)
    except Exception as e:  # no file at the path
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], COLLISION_SCHEMA)
        raise
    raw = raw.toDF(*[snake_case(c) for c in raw.columns])
    out = _typed(raw, COLLISION_SCHEMA, ["crash_date"], path)
    day = F.substring("crash_date", 1, 10)
    if start is not None:
        out = out.where(day >= F.lit(start))
    if end is not None:
        out = out.where(day <= F.lit(end))
    return out


def _ring_points(ring: Column) -> Column:
    return F.transform(ring, lambda p: F.struct(p[0].alias("x"), p[1].alias("y")))


def read_zone_shapes_geojson(spark: SparkSession, path: str, zones: DataFrame | None = None) -> DataFrame:
    """Zone polygons from a GeoJSON FeatureCollection.

    The zone id is the first present of the ``zone_id``, ``LocationID`` and
    ``OBJECTID`` properties. Polygon and MultiPolygon coordinates become one
    list of closed rings (parts and holes alike, read by the even-odd rule).
    Given the zone dimension (``zone_id``, ``zone_name``, ``borough``), its
    attributes fill names and boroughs the file leaves empty; it is a fixed
    catalogue and is broadcast.
    """
    feature = T.StructType([
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
        T.StructField("geometry", T.StructType([T.StructField("type", T.StringType()),
                                                T.StructField("coordinates", T.StringType())]))])
    doc = (spark.read.schema(T.StructType([T.StructField("features", T.ArrayType(feature))]))
           .option("multiLine", True).json(path))
    f = doc.select(F.explode("features").alias("f")).select("f.properties", "f.geometry")
    props = F.col("properties")
    zone_id = F.coalesce(props["zone_id"], props["LocationID"], props["OBJECTID"]).try_cast("double").cast("int")
    gtype = F.col("geometry.type")
    coords = F.col("geometry.coordinates")
    rings = (F.when(gtype == "Polygon", F.from_json(coords, "array<array<array<double>>>"))
             .when(gtype == "MultiPolygon", F.flatten(F.from_json(coords, "array<array<array<array<double>>>>"))))
    shapes = f.select(zone_id.alias("zone_id"),
                      F.coalesce(props["zone_name"], props["zone"]).alias("zone_name"),
                      props["borough"].alias("borough"),
                      F.transform(rings, _ring_points).alias("rings"))
    if zones is not None:
        z = F.broadcast(zones.select("zone_id", F.col("zone_name").alias("_zn"), F.col("borough").alias("_zb")))
        shapes = shapes.join(z, "zone_id", "left").select(
            "zone_id", F.coalesce("zone_name", "_zn").alias("zone_name"),
            F.coalesce("borough", "_zb").alias("borough"), "rings")
    return shapes.select(*[F.col(fl.name).cast(fl.dataType) for fl in ZONE_SHAPE_SCHEMA.fields])


# Delivery files looked for, in order, when ``<table>.parquet`` is absent.
DELIVERED = {
    "taxi_zones": [("taxi_zones.csv", read_zone_lookup_csv)],
    "weather_readings": [("weather_readings.json", read_weather_json), ("weather_readings.csv", read_weather_csv)],
    "collisions": [("collisions.csv", read_collisions_csv)],
    "zone_shapes": [("zone_shapes.geojson", read_zone_shapes_geojson)],
}


def read_delivered(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The table ``name`` from its delivery file under ``root``, if present."""
    import os
    for file_name, reader in DELIVERED.get(name, []):
        path = os.path.join(root, file_name)
        if os.path.exists(path):
            return reader(spark, path)
    return None
