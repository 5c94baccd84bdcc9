"""Zone-hour context: weather, collisions and calendars with disruption signals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEATHER_COLUMNS = ["temperature", "precipitation", "snowfall", "wind_speed", "humidity", "weather_code"]
CONTEXT_COLUMNS = [
    "temperature", "precipitation", "snowfall", "wind_speed", "humidity", "weather_code",
    "weather_category", "weather_available",
    "zone_incident_count", "citywide_incident_count", "incident_intensity", "incident_flag",
    "event_active", "event_intensity", "road_closure_flag",
    "event_intensity_score", "road_disruption_flag", "event_flag", "disruption_score",
    "event_mapping_quality",
]


def zone_hour_context(incidents: DataFrame, calendar: DataFrame, weather: DataFrame) -> DataFrame:
    """Join per-panel-row incident and calendar signals (same keys) and the
    hourly weather, then derive the disruption signals.

    Hours without weather get 0 measures, category ``unknown`` and
    ``weather_available`` 0.
    """
    w = weather.select("timestamp", *WEATHER_COLUMNS, "weather_category",
                       F.lit(1).alias("weather_available"))
    j = incidents.join(calendar, ["zone_id", "timestamp"]).join(w, "timestamp", "left")
    filled = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in WEATHER_COLUMNS}
    filled["weather_category"] = F.coalesce(F.col("weather_category"), F.lit("unknown"))
    filled["weather_available"] = F.coalesce(F.col("weather_available"), F.lit(0)).cast("int")
    j = j.withColumns(filled)
    score = F.col("incident_intensity") + F.col("event_intensity")
    road = F.greatest(F.col("road_closure_flag"), F.col("incident_flag"))
    flag = F.greatest(F.col("event_active"), F.col("incident_flag"), F.col("road_closure_flag"))
    j = j.withColumns({
        "event_intensity_score": score.cast("double"),
        "road_disruption_flag": road.cast("int"),
        "event_flag": flag.cast("int"),
        "disruption_score": (score + F.col("road_closure_flag") + F.col("incident_flag")).cast("double"),
        "event_mapping_quality": (F.when(F.col("zone_incident_count") > 0, F.lit("zone_specific"))
                                  .when(F.col("citywide_incident_count") > 0, F.lit("citywide"))
                                  .otherwise(F.lit("none"))),
    })
    return j.select("zone_id", "timestamp", *CONTEXT_COLUMNS)


def context_timeline(weather: DataFrame, mapped_collisions: DataFrame) -> DataFrame:
    """Hourly weather beside the count of all kept collisions (full outer)."""
    counts = mapped_collisions.groupBy("timestamp").agg(F.count(F.lit(1)).alias("_n"))
    w = weather.select("timestamp", "temperature", "precipitation", "snowfall", "weather_category")
    return (w.join(counts, "timestamp", "full_outer")
            .select("timestamp", "temperature", "precipitation", "snowfall", "weather_category",
                    F.coalesce("_n", F.lit(0)).cast("long").alias("incident_count")))


def context_interactions(frame: DataFrame) -> DataFrame:
    """Indicator and interaction features; ``frame`` holds context, panel
    counts, the rush-hour flag and the trailing 24-hour mean."""
    rain = F.when(F.col("precipitation") > 0, 1).otherwise(0)
    heavy = F.when(F.col("precipitation") >= 5, 1).otherwise(0)
    snow = F.when(F.coalesce(F.col("snowfall"), F.lit(0.0)) > 0, 1).otherwise(0)
    return frame.withColumns({
        "rain_indicator": rain.cast("int"),
        "heavy_rain_indicator": heavy.cast("int"),
        "snowfall_indicator": snow.cast("int"),
        "rain_x_rush_hour": (rain * F.col("is_rush_hour")).cast("int"),
        "snow_x_zone_demand": (snow * F.col("pickup_count")).cast("double"),
        "event_x_baseline_demand": (F.col("event_intensity_score")
                                    * F.coalesce(F.col("pickup_count_roll_mean_24"), F.lit(0.0))).cast("double"),
        "accident_x_pickup_pressure": (F.col("incident_flag") * F.col("pickup_count")).cast("double"),
    })
