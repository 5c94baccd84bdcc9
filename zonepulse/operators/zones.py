"""Zone dimension, reportable-zone flags and the shape catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def zone_dimension(lookup: DataFrame) -> DataFrame:
    """Zone lookup renamed to (zone_id, borough, zone_name, service_zone).

    Rows without an id and exact repeats are dropped; values are kept as
    stored. When one id still has several differing rows, the first by
    (borough, zone_name, service_zone) wins so the id stays a key.
    """
    renamed = lookup.select(F.col("LocationID").alias("zone_id"), F.col("Borough").alias("borough"),
                            F.col("Zone").alias("zone_name"), F.col("service_zone"))
    distinct = renamed.where(F.col("zone_id").isNotNull()).dropDuplicates()
    w = Window.partitionBy("zone_id").orderBy(F.col("borough").asc_nulls_last(),
                                              F.col("zone_name").asc_nulls_last(),
                                              F.col("service_zone").asc_nulls_last())
    return (distinct.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn"))


def reportable_zones(zones: DataFrame) -> DataFrame:
    """Flags for zones fit for the catalogue and for rankings, with catalogue order.

    Catalogue: name and borough present, not blank, and (lower-cased) free of
    'outside' and 'none'. Ranking additionally excludes boroughs 'unknown',
    'n/a' and dash-only values.
    """
    name = F.lower(F.trim(F.col("zone_name")))
    boro = F.lower(F.trim(F.col("borough")))
    catalogue = (F.col("zone_name").isNotNull() & F.col("borough").isNotNull()
                 & (name != "") & (boro != "")
                 & ~name.contains("outside") & ~name.contains("none")
                 & ~boro.contains("outside") & ~boro.contains("none"))
    ranking = catalogue & ~boro.isin("unknown", "n/a") & ~boro.rlike("^-+$")
    flagged = zones.select("zone_id", "zone_name", "borough",
                           catalogue.alias("catalogue"), ranking.alias("ranking"))
    # The catalogue is one row per zone of a fixed lookup, so numbering it in
    # one ordered window is a small task.
    w = Window.partitionBy("catalogue").orderBy("borough", "zone_name", "zone_id")
    return flagged.withColumn(
        "catalogue_order",
        F.when(F.col("catalogue"), F.row_number().over(w)).cast("int"))


def zone_shape_catalog(shapes: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone polygons with name and borough completed from the zone lookup."""
    z = F.broadcast(zones.select("zone_id", F.col("zone_name").alias("_zn"),
                                 F.col("borough").alias("_bo"), "service_zone"))
    return (shapes.join(z, "zone_id", "left")
            .select("zone_id",
                    F.coalesce("zone_name", "_zn").alias("zone_name"),
                    F.coalesce("borough", "_bo").alias("borough"),
                    "service_zone",
                    F.size("rings").cast("int").alias("ring_count"),
                    F.aggregate("rings", F.lit(0), lambda acc, r: acc + F.size(r)).cast("int")
                    .alias("vertex_count"),
                    "rings"))
