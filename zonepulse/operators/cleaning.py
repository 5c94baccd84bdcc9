"""Trip validation and cleaning with a stage-by-stage audit.

Stages run in this order, each over the survivors of the one before:
missing_timestamp, duplicate, source_month, outlier, unknown_zone.

Exact duplicates are found first (``repeats``). Every later stage is a per-row
predicate over the distinct rows, which lets one aggregation produce the whole
audit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.columns import hour_floor, month_of_file
from zonepulse.operators.repeats import distinct_rows
from zonepulse.sources.tables import TRIP_COLUMNS, nan_to_null

STAGES = ["missing_timestamp", "duplicate", "source_month", "outlier", "unknown_zone"]
RULES = ["duration_low", "duration_high", "distance_low", "distance_high",
         "fare", "total", "passengers", "missing_zone"]
DOUBLE_TRIP_COLUMNS = ["passenger_count", "trip_distance", "RatecodeID", "fare_amount", "extra",
                       "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
                       "total_amount"]


@dataclass(frozen=True)
class TripBounds:
    """Inclusive bounds of a valid trip."""
    min_minutes: float = 1.0
    max_minutes: float = 180.0
    min_distance: float = 0.05
    max_distance: float = 80.0
    min_fare: float = 0.0
    max_fare: float = 500.0
    min_total: float = 0.0
    max_total: float = 600.0
    min_passengers: float = 0.0
    max_passengers: float = 6.0


def duration_minutes(pickup: str = "tpep_pickup_datetime",
                     dropoff: str = "tpep_dropoff_datetime") -> Column:
    """Fractional minutes between pickup and drop-off."""
    return (F.unix_micros(F.col(dropoff).cast("timestamp"))
            - F.unix_micros(F.col(pickup).cast("timestamp"))) / F.lit(60_000_000.0)


def _outside(c: Column, lo: float, hi: float) -> Column:
    """True when missing (NULL or NaN) or outside [lo, hi]."""
    return c.isNull() | F.isnan(c) | (c < lo) | (c > hi)


def rule_columns(b: TripBounds) -> dict[str, Column]:
    """One boolean per outlier rule (NULL-safe: never NULL)."""
    dur = duration_minutes()
    dist = nan_to_null(F.col("trip_distance"))
    return {
        "duration_low": F.coalesce(dur < b.min_minutes, F.lit(False)),
        "duration_high": F.coalesce(dur > b.max_minutes, F.lit(False)),
        "distance_low": F.coalesce(dist < b.min_distance, F.lit(False)),
        "distance_high": F.coalesce(dist > b.max_distance, F.lit(False)),
        "fare": _outside(F.col("fare_amount"), b.min_fare, b.max_fare),
        "total": _outside(F.col("total_amount"), b.min_total, b.max_total),
        "passengers": _outside(F.col("passenger_count"), b.min_passengers, b.max_passengers),
        "missing_zone": F.col("PULocationID").isNull() | F.col("DOLocationID").isNull(),
    }


def classify_trips(raw: DataFrame, zones: DataFrame, bounds: TripBounds = TripBounds()) -> DataFrame:
    """Distinct trip rows with their copy count, first failing stage and rule hits.

    ``zones`` is the zone dimension (``zone_id``); it is a fixed catalogue and
    is broadcast. Output columns: the 18 trip columns, ``copies`` (how many
    identical raw rows), ``stage`` (first failing stage after the duplicate
    check, or ``clean``) and one boolean column per outlier rule.
    """
    distinct = distinct_rows(raw.select(*TRIP_COLUMNS))
    ids = zones.select(F.col("zone_id")).where(F.col("zone_id").isNotNull()).distinct()
    pu = F.broadcast(ids.select(F.col("zone_id").alias("PULocationID"), F.lit(True).alias("_pu_ok")))
    do = F.broadcast(ids.select(F.col("zone_id").alias("DOLocationID"), F.lit(True).alias("_do_ok")))
    rules = rule_columns(bounds)
    tagged = (distinct.join(pu, "PULocationID", "left").join(do, "DOLocationID", "left")
              .withColumns(rules))
    has_ts = F.col("tpep_pickup_datetime").isNotNull() & F.col("tpep_dropoff_datetime").isNotNull()
    month_ok = F.coalesce(
        F.date_format("tpep_pickup_datetime", "yyyy-MM") == month_of_file("source_file"), F.lit(False))
    any_rule = F.lit(False)
    for r in RULES:
        any_rule = any_rule | F.col(r)
    zone_ok = F.coalesce(F.col("_pu_ok"), F.lit(False)) & F.coalesce(F.col("_do_ok"), F.lit(False))
    stage = (F.when(~has_ts, F.lit("missing_timestamp"))
             .when(~month_ok, F.lit("source_month"))
             .when(any_rule, F.lit("outlier"))
             .when(~zone_ok, F.lit("unknown_zone"))
             .otherwise(F.lit("clean")))
    return tagged.withColumn("stage", stage).select(*TRIP_COLUMNS, "copies", "stage", *RULES)


def clean_trips(classified: DataFrame) -> DataFrame:
    """Surviving trips, each distinct row once, NaN doubles as NULL, plus
    ``trip_duration_minutes`` and ``pickup_hour``."""
    kept = classified.where(F.col("stage") == "clean")
    cols = [nan_to_null(F.col(c)).alias(c) if c in DOUBLE_TRIP_COLUMNS else F.col(c)
            for c in TRIP_COLUMNS]
    return kept.select(*cols,
                       duration_minutes().alias("trip_duration_minutes"),
                       hour_floor("tpep_pickup_datetime").alias("pickup_hour"))


def rejected_trips(classified: DataFrame) -> DataFrame:
    """Quarantine: each distinct rejected row with its first failing stage.

    ``rows`` is how many raw rows it stands for (extra copies of a clean or
    later-rejected row are listed under ``duplicate``), so a row repeated very
    many times stays one record.
    """
    has_ts = F.col("stage") != "missing_timestamp"
    dup = (classified.where(has_ts & (F.col("copies") > 1))
           .select(*TRIP_COLUMNS, F.lit("duplicate").alias("stage"),
                   (F.col("copies") - 1).alias("rows")))
    other = (classified.where(F.col("stage") != "clean")
             .select(*TRIP_COLUMNS, "stage",
                     F.when(has_ts, F.lit(1)).otherwise(F.col("copies")).cast("long").alias("rows")))
    return other.unionByName(dup)


def cleaning_audit(classified: DataFrame) -> DataFrame:
    """Rows in, dropped and out per stage, and hits per outlier rule.

    One aggregation over the classified distinct rows; the result is reshaped
    into (measure, name, rows_in, rows_dropped, rows_out) rows on executors.
    """
    c = F.col("copies")
    s = F.col("stage")
    has_ts = s != "missing_timestamp"
    entering_outlier = has_ts & (s != "source_month")
    aggs = [
        F.sum(c).alias("raw"),
        F.sum(F.when(~has_ts, c).otherwise(0)).alias("missing_timestamp"),
        F.sum(F.when(has_ts, c - 1).otherwise(0)).alias("duplicate"),
        F.count_if(s == "source_month").alias("source_month"),
        F.count_if(s == "outlier").alias("outlier"),
        F.count_if(s == "unknown_zone").alias("unknown_zone"),
        F.count_if(entering_outlier).alias("outlier_in"),
    ] + [F.count_if(entering_outlier & F.col(r)).alias(f"rule_{r}") for r in RULES]
    totals = classified.agg(*aggs).select(*[F.coalesce(F.col(x), F.lit(0)).cast("long").alias(x)
                                            for x in ["raw", *STAGES, "outlier_in",
                                                      *[f"rule_{r}" for r in RULES]]])
    rows = []
    running = F.col("raw")
    for st in STAGES:
        rows.append(F.struct(F.lit("stage").alias("measure"), F.lit(st).alias("name"),
                             running.alias("rows_in"), F.col(st).alias("rows_dropped"),
                             (running - F.col(st)).alias("rows_out")))
        running = running - F.col(st)
    for r in RULES:
        rows.append(F.struct(F.lit("rule").alias("measure"), F.lit(r).alias("name"),
                             F.col("outlier_in").alias("rows_in"), F.col(f"rule_{r}").alias("rows_dropped"),
                             (F.col("outlier_in") - F.col(f"rule_{r}")).alias("rows_out")))
    return totals.select(F.inline(F.array(*rows)))
