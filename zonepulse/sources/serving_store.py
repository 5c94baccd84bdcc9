"""The dashboard's zone-hour table, from the first stored table that has what it needs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonepulse.sources.tables import MissingColumnsError, read_declared

SERVING_COLUMNS = """
    zone_id INT, timestamp TIMESTAMP_NTZ, zone_name STRING, borough STRING, service_zone STRING, pickup_count BIGINT,
    pickup_count_roll_mean_24 DOUBLE, target_pickup_count_next_hour BIGINT, temperature DOUBLE, precipitation DOUBLE,
    weather_category STRING, event_intensity_score DOUBLE, disruption_score DOUBLE, incident_flag INT,
    road_closure_flag INT"""
NEEDED = ["zone_id", "timestamp", "pickup_count", "pickup_count_roll_mean_24", "target_pickup_count_next_hour"]

#: Names that stored tables give to these columns, best first.
STORED_NAMES = {
    "timestamp": ["timestamp", "datetime", "pickup_datetime", "hour_start", "ts"],
    "zone_id": ["zone_id", "PULocationID", "LocationID", "location_id"],
    "zone_name": ["zone_name", "Zone"],
    "borough": ["borough", "Borough"],
    "service_zone": ["service_zone", "ServiceZone"],
}


def serving_table(spark: SparkSession, stores: dict[str, str], zones: DataFrame) -> DataFrame:
    """Rows of the first of ``stores`` (name: path) that exists, has the needed columns and is not empty.

    Zone attributes that are missing there come from the zone dimension;
    ``source`` names the store. Without a usable store the table is empty.
    """
    schema = StructType.fromDDL(SERVING_COLUMNS)
    found = spark.createDataFrame([], schema).withColumn("source", F.lit(None).cast("string"))
    for name, path in stores.items():
        try:
            rows = read_declared(spark, path, schema, NEEDED, STORED_NAMES)
        except MissingColumnsError:
            continue
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        if not rows.isEmpty():
            found = rows.withColumn("source", F.lit(name))
            break
    attributes = ["zone_name", "borough", "service_zone"]
    lookup = zones.select("zone_id", *[F.col(c).alias(f"looked_up_{c}") for c in attributes])
    filled = found.join(lookup, "zone_id", "left").withColumns(
        {c: F.coalesce(c, f"looked_up_{c}") for c in attributes})
    return filled.select(*schema.names, "source")
