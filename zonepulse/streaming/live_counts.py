"""Zone-hour pickup counts maintained from trip files arriving as a stream.

By default the stream groups trips by (pickup hour, pickup zone) with no
watermark, so rows arriving late and in any order still count in their own
hour; the state holds one row per zone-hour seen. Given ``allowed_lateness``
(for example ``"48 hours"``), a watermark on the pickup hour lets Spark drop
the state of hours older than the lateness bound, keeping state bounded on a
stream that runs for years; records later than the bound are then ignored. Each micro-batch emits the new totals of
the keys it touched (update mode) and writes them under its batch id, which
makes a replayed batch overwrite its own output: with the checkpoint this
gives exactly-once results across restarts. Reading the table takes, per
key, the total from the latest batch.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonepulse.functions.columns import hour_floor
from zonepulse.sources.tables import TRIP_SCHEMA

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def counts_stream(spark: SparkSession, source_dir: str, table_glob: str = "taxi_trips*.parquet",
                  max_files_per_trigger: int | None = None, allowed_lateness: str | None = None) -> DataFrame:
    """Streaming aggregate of trips per pickup hour and zone.

    ``table_glob`` matches trip tables in ``source_dir``, each a file or a folder of files.
    """
    reader = spark.readStream.schema(TRIP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    trips = reader.parquet(f"{source_dir.rstrip('/')}/{table_glob}")
    fare = F.col("fare_amount")
    keyed = (trips.where(F.col("tpep_pickup_datetime").isNotNull() & F.col("PULocationID").isNotNull())
             .withColumn("timestamp", hour_floor("tpep_pickup_datetime")))
    aggs = [F.count(F.lit(1)).alias("trips"),
            F.coalesce(F.sum(F.when(fare.isNotNull() & ~F.isnan(fare), fare)), F.lit(0.0)).alias("fare_sum")]
    if not allowed_lateness:
        return keyed.groupBy("timestamp", F.col("PULocationID").alias("zone_id")).agg(*aggs)
    # Watermarks need a zoned timestamp; with the session in UTC the wall-clock
    # hour converts to it and back unchanged.
    zoned = keyed.withColumn("_event_hour", F.col("timestamp").cast("timestamp"))
    return (zoned.withWatermark("_event_hour", allowed_lateness)
            .groupBy("_event_hour", F.col("PULocationID").alias("zone_id")).agg(*aggs)
            .select(F.col("_event_hour").cast("timestamp_ntz").alias("timestamp"), "zone_id", "trips", "fare_sum"))


def _writer(updates_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(os.path.join(updates_dir, f"batch_id={batch_id}")))
    return write


def run_live_counts(spark: SparkSession, source_dir: str, output_dir: str, checkpoint: str,
                    table_glob: str = "taxi_trips*.parquet", max_files_per_trigger: int | None = None,
                    allowed_lateness: str | None = None) -> None:
    """Process every file available now, then stop (restartable)."""
    try:
        if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None:
            spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    except Exception:
        pass
    q = (counts_stream(spark, source_dir, table_glob, max_files_per_trigger, allowed_lateness)
         .writeStream.outputMode("update")
         .foreachBatch(_writer(os.path.join(output_dir, "updates")))
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()


def read_live_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current totals: per key, the row written by the latest batch."""
    path = os.path.join(output_dir, "updates")
    try:
        upd = spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        # No batch has had a trip yet.
        return spark.createDataFrame([], "timestamp timestamp_ntz, zone_id int, trips bigint, fare_sum double")
    w = Window.partitionBy("timestamp", "zone_id").orderBy(F.col("batch_id").desc())
    return (upd.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("timestamp", "zone_id", F.col("trips").cast("long"), F.col("fare_sum").cast("double")))


def surge_alerts(counts: DataFrame) -> DataFrame:
    """Zone-hours whose trips reach the high-pressure level against the zone's 24 hours before.

    ``counts`` are the current totals of the stream (timestamp, zone_id, trips),
    so a late trip also changes or withdraws the alerts of the 24 hours after it.
    A ratio of 1.35 is compared in whole numbers.
    """
    hour = F.unix_seconds(F.col("timestamp").cast("timestamp")) / 3600
    day = Window.partitionBy("zone_id").orderBy(hour.cast("long")).rangeBetween(-24, -1)
    rows = counts.select("timestamp", "zone_id", "trips", F.sum("trips").over(day).alias("previous"))
    return (rows.where((F.col("previous") > 0) & (480 * F.col("trips") >= 27 * F.col("previous")))
            .withColumn("ratio", F.col("trips") / (F.col("previous") / 24)))
