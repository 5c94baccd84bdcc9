"""Collisions: timestamps, zone mapping, hourly signals and coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.columns import hour_floor, one_row_join
from zonepulse.operators.spatial import assign_zone

CLOCK = r"^(\d{1,2}):(\d{2})$"


def collision_hour(date_col: str = "crash_date", time_col: str = "crash_time") -> Column:
    """Hour of a collision: the date (first 10 characters) plus H:MM / HH:MM
    when valid (hour 0-23, minute 0-59), else midnight; NULL without a date."""
    d = F.try_to_date(F.substring(F.col(date_col), 1, 10), "yyyy-MM-dd")
    t = F.trim(F.col(time_col))
    hh = F.regexp_extract(t, CLOCK, 1)
    mm = F.regexp_extract(t, CLOCK, 2)
    ok = F.coalesce(t.rlike(CLOCK), F.lit(False))
    h = F.when(ok, hh.cast("int"))
    m = F.when(ok, mm.cast("int"))
    valid = ok & (h <= 23) & (m <= 59)
    mins = F.when(valid, h * 60 + m).otherwise(F.lit(0))
    ts = F.timestamp_add("MINUTE", mins, d.cast("timestamp_ntz"))
    return F.when(d.isNotNull(), hour_floor(ts))


def intensity(injured: str = "number_of_persons_injured", killed: str = "number_of_persons_killed") -> Column:
    return (1 + F.coalesce(F.col(injured), F.lit(0)) + 3 * F.coalesce(F.col(killed), F.lit(0))).cast("double")


def mapped_collisions(collisions: DataFrame, shapes: DataFrame, keep_coordinates: bool = False) -> DataFrame:
    """Kept collisions (valid date) with hour, zone and intensity."""
    c = collisions.select("collision_id", "latitude", "longitude",
                          collision_hour().alias("timestamp"), intensity().alias("intensity"))
    c = c.where(F.col("timestamp").isNotNull())
    located = assign_zone(c, shapes)
    cols = ["collision_id", "timestamp", "zone_id", "intensity"]
    if keep_coordinates:
        cols += ["latitude", "longitude"]
    return located.select(*cols)


def incident_hourly(mapped: DataFrame) -> DataFrame:
    """Count and intensity per (hour, zone); NULL zone is the citywide group."""
    return (mapped.groupBy("timestamp", "zone_id")
            .agg(F.count(F.lit(1)).alias("incident_count"),
                 F.sum("intensity").alias("intensity_sum")))


def incident_context(panel_keys: DataFrame, hourly: DataFrame) -> DataFrame:
    """Collision signals per panel row.

    In an hour with mapped collisions, zones with their own collisions get
    their count plus the hour's unmapped count and intensity; other zones get
    zeros. In an hour with only unmapped collisions, every zone gets the
    unmapped count and intensity.
    """
    zoned = (hourly.where(F.col("zone_id").isNotNull())
             .select("timestamp", "zone_id", F.col("incident_count").alias("_zc"),
                     F.col("intensity_sum").alias("_zi")))
    per_hour = (hourly.groupBy("timestamp")
                .agg(F.max(F.col("zone_id").isNotNull()).alias("_has_mapped"),
                     F.sum(F.when(F.col("zone_id").isNull(), F.col("incident_count"))).alias("_uc"),
                     F.sum(F.when(F.col("zone_id").isNull(), F.col("intensity_sum"))).alias("_ui")))
    j = (panel_keys.join(zoned, ["zone_id", "timestamp"], "left")
         .join(per_hour, "timestamp", "left"))
    own = F.col("_zc").isNotNull()
    only_unmapped = F.coalesce(~F.col("_has_mapped"), F.lit(False))
    uc = F.coalesce(F.col("_uc"), F.lit(0))
    ui = F.coalesce(F.col("_ui"), F.lit(0.0))
    zone_count = F.coalesce(F.col("_zc"), F.lit(0)).cast("long")
    city = F.when(own | only_unmapped, uc).otherwise(F.lit(0)).cast("long")
    inten = (F.when(own, F.col("_zi") + ui).when(only_unmapped, ui).otherwise(F.lit(0.0))).cast("double")
    return j.select("zone_id", "timestamp", zone_count.alias("zone_incident_count"),
                    city.alias("citywide_incident_count"), inten.alias("incident_intensity"),
                    F.when(zone_count + city > 0, 1).otherwise(0).cast("int").alias("incident_flag"))


def incident_coverage(collisions: DataFrame, mapped: DataFrame, flagged_panel: DataFrame) -> DataFrame:
    """One-row summary of how many collisions were timestamped and mapped."""
    raw = collisions.agg(F.count(F.lit(1)).alias("raw_records"))
    kept = mapped.agg(
        F.count(F.lit(1)).alias("_kept"),
        F.count_if(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("with_coordinates"),
        F.count_if(F.col("zone_id").isNotNull()).alias("mapped"),
        F.count_if(F.col("zone_id").isNull()).alias("unmapped"),
        F.count_distinct("zone_id").alias("mapped_zones"),
        F.count_distinct("timestamp").alias("incident_hours"))
    flagged = flagged_panel.agg(
        (100.0 * F.avg(F.when(F.col("incident_flag") == 1, 1.0).otherwise(0.0))).alias("pct_panel_rows_flagged"))
    out = one_row_join(one_row_join(raw, kept), flagged)
    return out.select("raw_records", (F.col("raw_records") - F.col("_kept")).alias("bad_time_dropped"),
                      "with_coordinates", "mapped", "unmapped", "mapped_zones", "incident_hours",
                      F.coalesce("pct_panel_rows_flagged", F.lit(0.0)).alias("pct_panel_rows_flagged"))
