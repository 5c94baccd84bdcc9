"""Writers for the prepared tables and the stored, month-partitioned panel.

Each run writes a new numbered version of its tables, so a rerun gives the same
tables, a run that stops midway changes nothing for readers, and no file that
was there before is removed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.functions.columns import month_of_file
from zonepulse.operators import cleaning, panel, zones
from zonepulse.sources.tables import read_table, read_trips


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write ``df`` to the new folder ``path`` as Parquet, CSV (with header) or JSON."""
    w = df.write.mode("errorifexists").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w.option("header", True).csv(path)
    elif fmt == "json":
        w.json(path)
    else:
        w.parquet(path)
    return path


class Versions:
    """Numbered versions (``v1``, ``v2``, ...) of the tables kept under one folder.

    A version counts once its last table is complete; until then readers get the
    one before. Older versions stay, as readers may still use them.
    """

    def __init__(self, spark: SparkSession, root: str, last_table: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.last_table = last_table

    def _found(self) -> dict[int, bool]:
        """Numbers in use, and whether each version is complete."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        fs = path(self.root).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path(self.root)):
            return {}
        names = [s.getPath().getName() for s in fs.listStatus(path(self.root))]
        return {int(n[1:]): fs.exists(path(f"{self.root}/{n}/{self.last_table}/_SUCCESS"))
                for n in names if re.fullmatch(r"v[0-9]+", n)}

    def latest(self) -> str | None:
        """Folder of the newest complete version."""
        complete = [n for n, done in self._found().items() if done]
        return f"{self.root}/v{max(complete)}" if complete else None

    def next(self) -> str:
        """Folder for a new version."""
        return f"{self.root}/v{max(self._found(), default=0) + 1}"


def prepare_dataset(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Build and store every prepared table, and report what was stored.

    All tables go into one new version under ``out_dir``. Its manifest is written
    last and switches them together, so a stopped run changes nothing for
    readers. With unchanged inputs the stored version stays as it is. A missing
    trip file, table or column ends the run before anything is written.
    """
    from zonepulse.operators.modeling import FEATURE_GROUPS
    from zonepulse.plans.workload import workload
    w = workload(spark, data_dir)
    for name in ("taxi_trips", "taxi_zones", "weather_readings", "collisions", "zone_shapes", "city_events", "road_closures"):
        w.raw(name)
    versions = Versions(spark, out_dir, "manifest")
    current = versions.latest()
    if current is None or spark.read.parquet(f"{current}/manifest").where(F.col("inputs") == w.tag).isEmpty():
        target = versions.next()
        month = F.date_format("timestamp", "yyyy-MM")
        tables = {
            "clean_trips": (w.clean_trips.withColumn("pickup_month", F.date_format("pickup_hour", "yyyy-MM")), ["pickup_month"]),
            "trip_cleaning_audit": (w.cleaning_audit, None),
            "zone_hour_panel": (w.panel.withColumn("month", month), ["month"]),
            "weather_context": (w.weather, None),
            "zone_hour_context": (w.context.withColumn("month", month), ["month"]),
            "feature_table": (w.feature_table, None),
        }
        write_table(cleaning.rejected_trips(w.classified_trips), f"{target}/rejected_trips", partition_by=["stage"])
        groups = [(g, c) for g, columns in FEATURE_GROUPS.items() for c in columns]
        write_table(spark.createDataFrame(groups, "feature_group string, column string").coalesce(1), f"{target}/feature_columns", "csv")
        report = None
        for name, (df, by) in tables.items():
            write_table(df, f"{target}/{name}", partition_by=by)
            zone = next((c for c in ("zone_id", "PULocationID") if c in df.columns), None)
            hour = next((c for c in ("timestamp", "pickup_hour") if c in df.columns), None)
            span = lambda f: (f(hour) if hour else F.lit(None)).cast("timestamp_ntz")
            row = spark.read.schema(df.schema).parquet(f"{target}/{name}").agg(
                F.count(F.lit(1)).alias("rows"), (F.count_distinct(zone) if zone else F.lit(None)).cast("long").alias("zones"),
                span(F.min).alias("first_hour"), span(F.max).alias("last_hour")).select(F.lit(name).alias("dataset"), "*", F.lit(w.tag).alias("inputs"))
            report = row if report is None else report.unionByName(row)
        write_table(report.coalesce(1), f"{target}/manifest")
    return spark.read.parquet(f"{versions.latest()}/manifest").drop("inputs")


class PanelStore:
    """A stored zone-hour aggregate and panel, both partitioned by month.

    A refresh cleans and aggregates only the trips of the given source months
    and takes the other months from the stored aggregate. The panel is rebuilt
    from the aggregates (one row per active zone-hour), because whole-span zone
    medians, the zone set and the hour range can change with any month. Both
    tables go into a new version, so all months switch at once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = Versions(spark, root, "panel")

    def _aggregate(self, data_dir: str, months: list[str] | None) -> DataFrame:
        trips = read_trips(self.spark, data_dir)
        if months is not None:
            trips = trips.where(month_of_file("source_file").isin(months))
        zd = zones.zone_dimension(read_table(self.spark, data_dir, "taxi_zones"))
        clean = cleaning.clean_trips(cleaning.classify_trips(trips, zd))
        return panel.zone_hour_aggregate(clean).withColumn("month", F.date_format("timestamp", "yyyy-MM"))

    def _write(self, data_dir: str, aggregate: DataFrame) -> None:
        target = self.versions.next()
        write_table(aggregate, f"{target}/aggregate", partition_by=["month"])
        stored = self.spark.read.schema(aggregate.schema).parquet(f"{target}/aggregate").drop("month")
        zd = zones.zone_dimension(read_table(self.spark, data_dir, "taxi_zones"))
        write_table(panel.dense_panel(stored, zd).withColumn("month", F.date_format("timestamp", "yyyy-MM")),
                    f"{target}/panel", partition_by=["month"])

    def exists(self) -> bool:
        return self.versions.latest() is not None

    def build(self, data_dir: str) -> None:
        """Load every month."""
        self._write(data_dir, self._aggregate(data_dir, None))

    def refresh(self, data_dir: str, months: list[str]) -> None:
        """Replace the given source months; a store without a complete version is built."""
        current = self.versions.latest()
        if current is None:
            self.build(data_dir)
            return
        fresh = self._aggregate(data_dir, months)
        kept = (self.spark.read.schema(fresh.schema).parquet(f"{current}/aggregate")
                .where(~F.col("month").isin(months)))
        self._write(data_dir, kept.unionByName(fresh))

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.versions.latest()}/panel").drop("month")
