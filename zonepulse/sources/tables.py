"""Declared schemas and readers for the raw tables of the workload.

Each reader checks that the required columns are present (failing before
any work is done), casts to the declared types and turns NaN into NULL where
a job treats NaN as missing. Files are read as Parquet; a table name is
resolved to ``<root>/<name>.parquet`` (a file or a folder of files).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRIP_SCHEMA = T.StructType([
    T.StructField("VendorID", T.IntegerType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("RatecodeID", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
])
TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]

ZONE_LOOKUP_SCHEMA = T.StructType([
    T.StructField("LocationID", T.IntegerType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
ZONE_SHAPE_SCHEMA = T.StructType([
    T.StructField("zone_id", T.IntegerType()),
    T.StructField("zone_name", T.StringType()),
    T.StructField("borough", T.StringType()),
    T.StructField("rings", T.ArrayType(T.ArrayType(POINT))),
])

WEATHER_SCHEMA = T.StructType([
    T.StructField("time", T.StringType()),
    T.StructField("temperature_2m", T.DoubleType()),
    T.StructField("precipitation", T.DoubleType()),
    T.StructField("snowfall", T.DoubleType()),
    T.StructField("wind_speed_10m", T.DoubleType()),
    T.StructField("relative_humidity_2m", T.DoubleType()),
    T.StructField("weather_code", T.DoubleType()),
])

COLLISION_SCHEMA = T.StructType([
    T.StructField("collision_id", T.LongType()),
    T.StructField("crash_date", T.StringType()),
    T.StructField("crash_time", T.StringType()),
    T.StructField("borough", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("number_of_persons_injured", T.IntegerType()),
    T.StructField("number_of_persons_killed", T.IntegerType()),
])

EVENT_SCHEMA = T.StructType([
    T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
    T.StructField("zone_id", T.IntegerType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_intensity", T.DoubleType()),
])

CLOSURE_SCHEMA = T.StructType([
    T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
    T.StructField("zone_id", T.IntegerType()),
    T.StructField("closure_name", T.StringType()),
    T.StructField("closure_severity", T.DoubleType()),
])

PREDICTION_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("zone_id", T.IntegerType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("scenario", T.StringType()),
    T.StructField("y_true", T.DoubleType()),
    T.StructField("y_pred", T.DoubleType()),
])

SIMULATION_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("zone_id", T.IntegerType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("model_name", T.StringType()),
    *[T.StructField(c, T.DoubleType()) for c in (
        "temperature", "precipitation", "snowfall", "wind_speed", "humidity",
        "event_intensity_score", "disruption_score", "incident_flag", "road_closure_flag",
        "pickup_count_roll_mean_24", "actual_next_hour_pickups")],
])

SCENARIO_SCHEMA = T.StructType([
    T.StructField("scenario_id", T.LongType()),
    T.StructField("demand_pct", T.DoubleType()),
    T.StructField("weather_severity", T.IntegerType()),
    T.StructField("incident_level", T.IntegerType()),
    T.StructField("event_level", T.IntegerType()),
])

SCHEMAS = {
    "taxi_trips": TRIP_SCHEMA,
    "taxi_zones": ZONE_LOOKUP_SCHEMA,
    "zone_shapes": ZONE_SHAPE_SCHEMA,
    "weather_readings": WEATHER_SCHEMA,
    "collisions": COLLISION_SCHEMA,
    "city_events": EVENT_SCHEMA,
    "road_closures": CLOSURE_SCHEMA,
    "model_predictions": PREDICTION_SCHEMA,
    "simulation_requests": SIMULATION_SCHEMA,
    "severity_scenarios": SCENARIO_SCHEMA,
}


class MissingColumnsError(ValueError):
    """A landed table lacks columns a job requires."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; other values pass unchanged."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def read_declared(spark: SparkSession, path: str, schema: T.StructType,
                  required: list[str] | None = None, names: dict[str, list[str]] | None = None) -> DataFrame:
    """Read Parquet, fail on missing required columns, cast to the schema.

    ``names`` lists the names that a column may have in the file, best first.

    Only the file footers are consulted for the presence check, so a missing
    column fails the job before any data is scanned.
    """
    found = spark.read.parquet(path)
    stored = {f.name: next((n for n in (names or {}).get(f.name, [f.name]) if n in found.columns), None)
              for f in schema.fields}
    need = required if required is not None else [f.name for f in schema.fields]
    missing = [c for c in need if stored[c] is None]
    if missing:
        raise MissingColumnsError(f"{path}: missing required columns {missing}")
    cols = []
    for f in schema.fields:
        if stored[f.name]:
            cols.append(F.col(f"`{stored[f.name]}`").cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return found.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table of the workload by name with its declared schema."""
    schema = SCHEMAS[name]
    required = None
    if name == "weather_readings":
        required = ["time"]
    elif name == "zone_shapes":
        required = ["zone_id", "rings"]
    return read_declared(spark, table_path(root, name), schema, required)


def read_trips(spark: SparkSession, root: str) -> DataFrame:
    """Raw trip records with file-name lineage.

    ``source_file`` is kept when the landed files carry it; otherwise it is
    taken from the file each row was read from.
    """
    path = table_path(root, "taxi_trips")
    found = spark.read.option("recursiveFileLookup", "true").parquet(path)
    required = [c for c in TRIP_COLUMNS if c != "source_file"]
    missing = [c for c in required if c not in found.columns]
    if missing:
        raise MissingColumnsError(f"{path}: missing required columns {missing}")
    src = (F.col("source_file") if "source_file" in found.columns
           else F.col("_metadata.file_name"))
    cols = [F.col(c).cast(TRIP_SCHEMA[c].dataType).alias(c) for c in required]
    return found.select(*cols, src.cast("string").alias("source_file"))
