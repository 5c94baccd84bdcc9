"""Zone-hour aggregation and the dense zone-hour panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.columns import hour_floor, one_row_join

TRIP_STATS = ["mean_trip_distance", "mean_total_amount", "mean_fare_amount",
              "mean_duration_minutes", "median_duration_minutes", "mean_passenger_count",
              "unique_dropoff_zones"]


def zone_hour_aggregate(clean: DataFrame) -> DataFrame:
    """Demand and trip statistics per (pickup hour, pickup zone).

    All aggregates combine partially on the map side, so a hot zone does not
    concentrate rows in one task. Distinct drop-off zones are collected as a
    set bounded by the zone catalogue, which avoids the expand-and-reshuffle
    plan of a distinct count next to other aggregates. The exact median keeps
    one count per distinct duration of a zone-hour; cleaning admits only
    durations of 1 to 180 minutes, so with clocks in whole seconds that is at
    most 10,741 entries however many trips share the hour.
    """
    return (clean.groupBy(F.col("pickup_hour").alias("timestamp"),
                          F.col("PULocationID").alias("zone_id"))
            .agg(F.count("VendorID").alias("pickup_count"),
                 F.avg("trip_distance").alias("mean_trip_distance"),
                 F.avg("total_amount").alias("mean_total_amount"),
                 F.avg("fare_amount").alias("mean_fare_amount"),
                 F.avg("trip_duration_minutes").alias("mean_duration_minutes"),
                 F.median("trip_duration_minutes").alias("median_duration_minutes"),
                 F.avg("passenger_count").alias("mean_passenger_count"),
                 F.size(F.collect_set("DOLocationID")).cast("long").alias("unique_dropoff_zones")))


def hour_bounds(df: DataFrame, col: str = "timestamp"):
    """(min, max) of a time column as Python values (one tiny aggregate)."""
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return row["lo"], row["hi"]


def hour_grid(zone_ids: DataFrame, lo, hi) -> DataFrame:
    """Every hour from lo to hi (inclusive) for each zone id.

    Zones are hash-spread first so that grid rows are generated in parallel.
    """
    hours = F.explode(F.sequence(F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz"),
                                 F.expr("INTERVAL 1 HOUR")))
    return zone_ids.repartition("zone_id").select("zone_id", hours.alias("timestamp"))


def dense_panel(agg: DataFrame, zones: DataFrame) -> DataFrame:
    """Every hour between the first and last aggregate hour x every active zone.

    Absent counts are 0. Each statistic keeps its value, else takes the zone's
    median over the whole span, else 0. Zone attributes come from ``zones``
    (a fixed catalogue, broadcast).
    """
    lo, hi = hour_bounds(agg)
    active = agg.select("zone_id").distinct()
    if lo is None:
        grid = active.select("zone_id", F.lit(None).cast("timestamp_ntz").alias("timestamp")).limit(0)
    else:
        grid = hour_grid(active, lo, hi)
    stats = agg.select("zone_id", "timestamp", "pickup_count",
                       *[F.col(c).cast("double").alias(c) for c in TRIP_STATS])
    medians = stats.groupBy("zone_id").agg(*[F.median(c).alias(f"_med_{c}") for c in TRIP_STATS])
    z = F.broadcast(zones.select("zone_id", "borough", "zone_name", "service_zone"))
    joined = (grid.join(stats, ["zone_id", "timestamp"], "left")
              .join(medians, "zone_id", "left")
              .join(z, "zone_id", "left"))
    return joined.select(
        "zone_id", "timestamp",
        F.coalesce("pickup_count", F.lit(0)).cast("long").alias("pickup_count"),
        *[F.coalesce(F.col(c), F.col(f"_med_{c}"), F.lit(0.0)).alias(c) for c in TRIP_STATS],
        "borough", "zone_name", "service_zone")


def supply_balance(clean: DataFrame) -> DataFrame:
    """Drop-offs against pickups for every zone and hour of the clean trips, gaps as 0.

    ``net_24`` sums ``net`` over the hour and the zone's 23 hours before it.
    """
    side = lambda zone, hour, pickup: clean.select(F.col(zone).alias("zone_id"), hour.alias("timestamp"), F.lit(pickup).alias("pickups"))
    moves = side("PULocationID", F.col("pickup_hour"), 1).union(side("DOLocationID", hour_floor("tpep_dropoff_datetime"), 0))
    counts = moves.groupBy("zone_id", "timestamp").agg(F.sum("pickups").alias("pickups"), F.sum(1 - F.col("pickups")).alias("dropoffs"))
    # One row per zone: the bounds are the same for all, so every zone gets the same hours.
    span = counts.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"))
    zones = counts.select("zone_id").distinct()
    grid = one_row_join(zones, span).select("zone_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("timestamp"))
    full = grid.join(counts, ["zone_id", "timestamp"], "left").fillna(0, ["pickups", "dropoffs"])
    full = full.withColumn("net", F.col("dropoffs") - F.col("pickups"))
    day = Window.partitionBy("zone_id").orderBy("timestamp").rowsBetween(-23, 0)
    return full.select("zone_id", "timestamp", "pickups", "dropoffs", "net", F.sum("net").over(day).alias("net_24"))
