"""Event and road-closure calendars expanded to hours and attached to zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.columns import hour_floor, parse_minute_text
from zonepulse.sources.tables import nan_to_null


def interval_hours(df: DataFrame, value_col: str, source: str) -> DataFrame:
    """One row per covered hour of each valid interval.

    Hours run from the start truncated to the hour to the end rounded up to
    the hour, inclusive. Unparseable or reversed intervals give no rows.
    ``value`` is the interval's value with NULL as 0 and 0 as 1.
    """
    v = nan_to_null(F.col(value_col))
    value = F.when(v.isNull(), F.lit(0.0)).when(v == 0, F.lit(1.0)).otherwise(v)
    return df.select(F.lit(source).alias("source"), "zone_id", F.explode(covered_hours()).alias("timestamp"), value.alias("value"))


def covered_hours() -> Column:
    """Hours from ``start_time`` to ``end_time`` as an array, NULL if a time is invalid or the end comes first."""
    s, e = parse_minute_text("start_time"), parse_minute_text("end_time")
    last = hour_floor(e)
    last = F.when(e == last, last).otherwise(F.timestamp_add("HOUR", F.lit(1), last))
    return F.when(e >= s, F.sequence(hour_floor(s), last, F.expr("INTERVAL 1 HOUR")))


def calendar_impact(events: DataFrame, closures: DataFrame, panel: DataFrame) -> DataFrame:
    """Pickups during each event and closure beside the usual ones of the same zones, weekdays and hours.

    The usual count is the mean over the panel rows that the entry doesn't
    cover; covered rows without such a counterpart are left out. The totals of
    each zone, weekday and hour of day are summed once, and each entry takes its
    own rows off them.
    """
    key = ["source", "name", "start_time", "end_time", "entry_zone"]
    entry = lambda df, source, name: df.select(F.lit(source).alias("source"), F.col(name).alias("name"), "start_time", "end_time",
                                               F.col("zone_id").alias("entry_zone"))
    entries = entry(events, "event", "event_name").union(entry(closures, "closure", "closure_name")).distinct()
    hours = entries.select(*key, F.explode(covered_hours()).alias("timestamp"))
    slot = ["zone_id", "day", "hour"]
    rows = panel.select("zone_id", "timestamp", F.weekday("timestamp").alias("day"), F.hour("timestamp").alias("hour"), "pickup_count")
    total = rows.groupBy(*slot).agg(F.count(F.lit(1)).alias("all_rows"), F.sum("pickup_count").alias("all_pickups"))
    zoned = hours.where("entry_zone IS NOT NULL").withColumn("zone_id", F.col("entry_zone")).join(rows, ["zone_id", "timestamp"])
    city = hours.where("entry_zone IS NULL").join(rows, "timestamp")
    own = zoned.unionByName(city).groupBy(*key, *slot).agg(F.count(F.lit(1)).alias("n"), F.sum("pickup_count").alias("pickups"))
    other = F.col("all_rows") - F.col("n")
    usual = F.col("n") * (F.col("all_pickups") - F.col("pickups")) / other
    found = own.join(total, slot).where(other > 0).groupBy(*key).agg(
        F.sum("n").alias("zone_hours"), F.sum("pickups").cast("long").alias("pickups"), F.sum(usual).alias("usual"))
    effect = F.when(F.col("usual") != 0, 100.0 * (F.col("pickups") - F.col("usual")) / F.col("usual"))
    return found.select("source", "name", "start_time", "end_time", F.col("entry_zone").alias("zone_id"), "zone_hours", "pickups", "usual",
                        effect.alias("effect_pct"))


def calendar_hours(events: DataFrame, closures: DataFrame) -> DataFrame:
    return (interval_hours(events, "event_intensity", "event")
            .unionByName(interval_hours(closures, "closure_severity", "closure")))


def _hour_signals(hours: DataFrame, keys: list[str]) -> DataFrame:
    is_event = F.col("source") == "event"
    return hours.groupBy(*keys).agg(
        F.max(F.when(is_event, 1).otherwise(0)).alias("_ev"),
        F.sum(F.when(is_event, F.col("value")).otherwise(0.0)).alias("_ei"),
        F.max(F.when(F.col("source") == "closure", 1).otherwise(0)).alias("_cl"))


def _z(c: str, default):
    return F.coalesce(F.col(c), F.lit(default))


def calendar_context(panel_keys: DataFrame, hours: DataFrame) -> DataFrame:
    """Per panel row: event_active, summed event_intensity, road_closure_flag.

    Interval hours are aggregated first (per zone-hour and per hour for
    citywide rows), so overlapping intervals add up without duplicating a
    panel row.
    """
    zoned = _hour_signals(hours.where(F.col("zone_id").isNotNull()), ["zone_id", "timestamp"])
    city = _hour_signals(hours.where(F.col("zone_id").isNull()), ["timestamp"])
    city = city.select("timestamp", *[F.col(c).alias(f"{c}_c") for c in ("_ev", "_ei", "_cl")])
    j = panel_keys.join(zoned, ["zone_id", "timestamp"], "left").join(city, "timestamp", "left")
    return j.select(
        "zone_id", "timestamp",
        F.greatest(_z("_ev", 0), _z("_ev_c", 0)).cast("int").alias("event_active"),
        (_z("_ei", 0.0) + _z("_ei_c", 0.0)).cast("double").alias("event_intensity"),
        F.greatest(_z("_cl", 0), _z("_cl_c", 0)).cast("int").alias("road_closure_flag"))
