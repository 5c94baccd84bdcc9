"""Hourly city weather from raw readings, gap-filled, with a category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.columns import hour_floor, parse_minute_text, weather_category, weather_status
from zonepulse.operators.ordering import interpolate_by_position
from zonepulse.sources.tables import nan_to_null

INTERPOLATED = ["temperature", "wind_speed", "humidity", "weather_code"]


def weather_hourly(readings: DataFrame) -> DataFrame:
    """One row per hour: means of temperature, wind and humidity; summed
    precipitation and snowfall (0 when no reading has one); the last non-null
    code by reading time (several codes at that same time: the highest)."""
    t = parse_minute_text("time")
    r = readings.select(
        t.alias("_t"),
        *[nan_to_null(F.col(a)).alias(b) for a, b in [
            ("temperature_2m", "temperature"), ("precipitation", "precipitation"),
            ("snowfall", "snowfall"), ("wind_speed_10m", "wind_speed"),
            ("relative_humidity_2m", "humidity"), ("weather_code", "weather_code")]]
    ).where(F.col("_t").isNotNull())
    return (r.groupBy(hour_floor("_t").alias("timestamp"))
            .agg(F.avg("temperature").alias("temperature"),
                 F.coalesce(F.sum("precipitation"), F.lit(0.0)).alias("precipitation"),
                 F.coalesce(F.sum("snowfall"), F.lit(0.0)).alias("snowfall"),
                 F.avg("wind_speed").alias("wind_speed"),
                 F.avg("humidity").alias("humidity"),
                 F.max_by("weather_code", F.when(F.col("weather_code").isNotNull(),
                                                 F.struct("_t", "weather_code")))
                 .alias("weather_code")))


def weather_context(readings: DataFrame) -> DataFrame:
    """Complete hourly weather rows: gaps filled by position, categorised."""
    hourly = weather_hourly(readings)
    filled = interpolate_by_position(hourly, "timestamp", INTERPOLATED)
    return filled.select("timestamp", "temperature", "precipitation", "snowfall", "wind_speed",
                         "humidity", "weather_code",
                         weather_category("weather_code").alias("weather_category"))


def weather_category_counts(weather: DataFrame) -> DataFrame:
    return weather.groupBy("weather_category").agg(F.count(F.lit(1)).alias("hours"))


def weather_demand(panel: DataFrame, weather: DataFrame) -> DataFrame:
    """Hours and mean citywide pickups for each named weather status."""
    city = panel.groupBy("timestamp").agg(F.sum("pickup_count").alias("pickups"))
    status = weather.select("timestamp", weather_status("weather_code").alias("weather_status"))
    return (city.join(status, "timestamp", "left").groupBy(F.coalesce("weather_status", F.lit("Unknown")).alias("weather_status"))
            .agg(F.count(F.lit(1)).alias("hours"), F.avg("pickups").alias("mean_pickups")))
