"""Monitoring over the serving frame: incident scores, rankings, borough
leaders, thresholds, priorities, alerts and recommendations, for every hour.

The serving frame has one row per panel zone-hour with pred, ratio, context
signals, incident score and zone attributes. Per-hour rankings are windows
partitioned by timestamp (at most one row per zone in each), and per-hour
summaries are plain groupings, so every hour is computed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.columns import ELEVATED_PRESSURE, HIGH_PRESSURE

REASONS = [("zone_incidents", "zone_incident_count"), ("incident", "incident_flag"),
           ("closure", "road_closure_flag"), ("disruption", "disruption_score"),
           ("event", "event_flag"), ("citywide_incidents", "citywide_incident_count")]


def add_incident_score(ctx: DataFrame) -> DataFrame:
    """score, active flag and ordered reasons per context row."""
    score = (F.col("zone_incident_count") + 2 * F.col("incident_flag") + 1.5 * F.col("road_closure_flag")
             + F.col("disruption_score") + F.col("event_flag")).cast("double")
    active = F.lit(False)
    for _, c in REASONS:
        active = active | F.coalesce(F.col(c) > 0, F.lit(False))
    reasons = F.array_compact(F.array(*[F.when(F.col(c) > 0, F.lit(n)) for n, c in REASONS]))
    return ctx.withColumns({"score": score, "active": active, "reasons": reasons})


def _rank_window(order: list[Column]) -> Window:
    return Window.partitionBy("timestamp").orderBy(*order)


def hourly_watchlist(frame: DataFrame, k: int = 5, metric: str = "ratio") -> DataFrame:
    """Top k zones per hour by ``metric`` (ratio, pred or score)."""
    if metric not in ("ratio", "pred", "score"):
        raise ValueError(f"unknown metric {metric}")
    w = _rank_window([F.col(metric).desc(), F.col("zone_id").asc()])
    return (frame.where(F.col(metric).isNotNull())
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("timestamp", F.col("rank").cast("int"), "zone_id", F.col(metric).cast("double").alias("value")))


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0.0))


def priority_ranking(frame: DataFrame) -> DataFrame:
    """Every zone ranked per hour by pred, ratio, score (NULL as 0), name, id."""
    w = _rank_window([_zero("pred").desc(), _zero("ratio").desc(), _zero("score").desc(),
                      F.col("zone_name").asc_nulls_last(), F.col("zone_id").asc()])
    return frame.select("timestamp", "zone_id", F.row_number().over(w).cast("int").alias("rank"),
                        "pred", "ratio", "score")


def pressure_band_counts(frame: DataFrame) -> DataFrame:
    return frame.groupBy("timestamp", "borough").agg(
        F.count_if(F.col("ratio") >= HIGH_PRESSURE).alias("high"),
        F.count_if(F.col("ratio") >= ELEVATED_PRESSURE).alias("elevated"),
        F.count("ratio").alias("valid"),
        F.count(F.lit(1)).alias("zones"))


def peak_borough(frame: DataFrame, ranking_zones: DataFrame) -> DataFrame:
    """Per hour, the reportable borough with the highest mean ratio
    (ties: larger pred sum, then name)."""
    keep = F.broadcast(ranking_zones.where("ranking").select("zone_id"))
    by = (frame.join(keep, "zone_id", "left_semi").where(F.col("borough").isNotNull())
          .groupBy("timestamp", "borough")
          .agg(F.avg("ratio").alias("mean_ratio"), F.sum("pred").alias("pred_sum")))
    w = _rank_window([F.col("mean_ratio").desc(), F.col("pred_sum").desc_nulls_last(), F.col("borough")])
    return (by.where(F.col("mean_ratio").isNotNull()).withColumn("_r", F.row_number().over(w))
            .where("_r = 1").select("timestamp", "borough", "mean_ratio", "pred_sum"))


def demand_concentration(frame: DataFrame) -> DataFrame:
    """Per hour, the borough with the most positive pred and its share."""
    by = (frame.where((F.col("pred") > 0) & F.col("borough").isNotNull())
          .groupBy("timestamp", "borough").agg(F.sum("pred").alias("borough_pred")))
    w = _rank_window([F.col("borough_pred").desc(), F.col("borough")])
    tot = Window.partitionBy("timestamp")
    return (by.withColumn("_total", F.sum("borough_pred").over(tot))
            .withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select("timestamp", "borough", "borough_pred",
                    (F.col("borough_pred") / F.col("_total")).alias("share")))


def dominant_borough(peaks: DataFrame, hours: int = 48) -> DataFrame:
    """The borough that won most of the latest ``hours`` peak hours."""
    latest = peaks.select("timestamp").distinct().orderBy(F.col("timestamp").desc()).limit(hours)
    recent = peaks.join(F.broadcast(latest), "timestamp", "left_semi")
    wins = recent.groupBy("borough").agg(F.count(F.lit(1)).alias("wins"))
    n = recent.agg(F.count(F.lit(1)).alias("hours"))
    top = wins.orderBy(F.col("wins").desc(), F.col("borough")).limit(1)
    return (top.withColumn("_one", F.lit(1)).join(F.broadcast(n.withColumn("_one", F.lit(1))), "_one")
            .select("borough", "wins", "hours"))


def borough_incident_load(frame: DataFrame, k: int = 6) -> DataFrame:
    by = (frame.where(F.col("borough").isNotNull()).groupBy("timestamp", "borough")
          .agg(F.sum(F.col("zone_incident_count") + F.col("incident_flag") + F.col("road_closure_flag"))
               .cast("double").alias("load"),
               F.sum(F.col("disruption_score") + 0.5 * F.col("event_flag")).cast("double").alias("disruption")))
    w = _rank_window([F.col("load").desc(), F.col("borough")])
    return (by.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("timestamp", "rank", "borough", "load", "disruption"))


def demand_quantiles(frame: DataFrame) -> DataFrame:
    """Per-hour prediction thresholds.

    p85: sorted positive pred at index min(n-1, floor(0.85 n)); t33 / t66:
    sorted non-negative pred at floor((m-1) p); q05 / q95: interpolated
    percentiles of all non-null pred.
    """
    pos_rank = Window.partitionBy("timestamp", "_pos").orderBy("pred")
    d = frame.select("timestamp", "pred").withColumn("_pos", F.col("pred") > 0)
    d = d.withColumn("_i_pos", F.row_number().over(pos_rank) - 1)
    nn_rank = Window.partitionBy("timestamp", "_nn").orderBy("pred")
    d = d.withColumn("_nn", F.col("pred") >= 0).withColumn("_i_nn", F.row_number().over(nn_rank) - 1)
    counts = frame.groupBy("timestamp").agg(
        F.count_if(F.col("pred") > 0).alias("_n"), F.count_if(F.col("pred") >= 0).alias("_m"),
        F.percentile("pred", 0.05).alias("q05"), F.percentile("pred", 0.95).alias("q95"))
    d = d.join(counts, "timestamp")
    i85 = F.least(F.col("_n") - 1, F.floor(0.85 * F.col("_n")))
    i33 = F.floor((F.col("_m") - 1) * 0.33)
    i66 = F.floor((F.col("_m") - 1) * 0.66)
    picks = d.groupBy("timestamp").agg(
        F.max(F.when(F.col("_pos") & (F.col("_i_pos") == i85), F.col("pred"))).alias("p85"),
        F.max(F.when(F.col("_nn") & (F.col("_i_nn") == i33), F.col("pred"))).alias("t33"),
        F.max(F.when(F.col("_nn") & (F.col("_i_nn") == i66), F.col("pred"))).alias("t66"),
        F.first("q05").alias("q05"), F.first("q95").alias("q95"))
    return picks.select("timestamp", "p85", "t33", "t66", "q05", "q95")


def zone_review_reason(frame: DataFrame, quantiles: DataFrame) -> DataFrame:
    j = frame.join(quantiles.select("timestamp", "p85"), "timestamp", "left")
    reason = (F.when(F.col("active"), F.lit("active_context"))
              .when(F.col("ratio") >= ELEVATED_PRESSURE, F.lit("elevated_pressure"))
              .when(F.col("p85").isNotNull() & (F.col("pred") >= F.col("p85")), F.lit("high_demand"))
              .otherwise(F.lit("typical")))
    return j.select("zone_id", "timestamp", reason.alias("reason"))


def hourly_counts(frame: DataFrame) -> DataFrame:
    """Per hour: high, active, zones, elevated share, mean ratio, precipitation."""
    return frame.groupBy("timestamp").agg(
        F.count_if(F.col("ratio") >= HIGH_PRESSURE).alias("high"),
        F.count_if(F.col("active")).alias("active"),
        F.count(F.lit(1)).alias("zones"),
        F.count_if(F.col("ratio") >= ELEVATED_PRESSURE).alias("elevated"),
        F.avg("ratio").alias("mean_ratio"),
        F.max("pred").alias("max_pred"),
        F.max("precipitation").alias("precipitation"),
        F.max("snowfall").alias("snowfall"))


def _priority(h: Column, c: Column, n: Column, e: Column | None) -> Column:
    share = h / F.greatest(n, F.lit(1))
    moderate = (h >= 1) | (c >= 2)
    if e is not None:
        moderate = moderate | (e >= 0.35)
    return (F.when(((h >= 15) & (c >= 6)) | ((share >= 0.12) & (c >= 4)), F.lit("High"))
            .when((h >= 5) | (c >= 5), F.lit("Elevated"))
            .when(moderate, F.lit("Moderate"))
            .otherwise(F.lit("Low")))


def monitoring_priority(counts: DataFrame) -> DataFrame:
    h, c, n = F.col("high"), F.col("active"), F.col("zones")
    e = F.col("elevated") / F.greatest(n, F.lit(1))
    return counts.select("timestamp", "high", "active", "zones",
                         _priority(h, c, n, None).alias("authority_priority"),
                         _priority(h, c, n, e).alias("company_priority"))


def alerts(frame: DataFrame, ranking: DataFrame, peaks: DataFrame, weather: DataFrame) -> DataFrame:
    """Coded per-hour alerts: context_zone, pressure_zone, peak_borough, weather."""
    act = (ranking.join(frame.select("timestamp", "zone_id", "active", "borough"), ["timestamp", "zone_id"])
           .where("active"))
    w1 = _rank_window([F.col("rank")])
    context_zone = (act.withColumn("_r", F.row_number().over(w1)).where("_r = 1")
                    .select("timestamp", F.lit("context_zone").alias("code"), "zone_id", "borough",
                            F.col("score").cast("double").alias("value")))
    w2 = _rank_window([F.col("ratio").desc(), F.col("zone_id")])
    pressure_zone = (frame.where(F.col("ratio").isNotNull()).withColumn("_r", F.row_number().over(w2))
                     .where((F.col("_r") == 1) & (F.col("ratio") >= ELEVATED_PRESSURE))
                     .select("timestamp", F.lit("pressure_zone").alias("code"), "zone_id", "borough",
                             F.col("ratio").alias("value")))
    peak = peaks.select("timestamp", F.lit("peak_borough").alias("code"),
                        F.lit(None).cast("int").alias("zone_id"), "borough", F.col("mean_ratio").alias("value"))
    hours = frame.select("timestamp").distinct()
    wx = (hours.join(weather.select("timestamp", "precipitation", "snowfall"), "timestamp")
          .where((F.col("precipitation") > 0) | (F.col("snowfall") > 0))
          .select("timestamp", F.lit("weather").alias("code"), F.lit(None).cast("int").alias("zone_id"),
                  F.lit(None).cast("string").alias("borough"),
                  (F.coalesce("precipitation", F.lit(0.0)) + F.coalesce("snowfall", F.lit(0.0))).alias("value")))
    return context_zone.unionByName(pressure_zone).unionByName(peak).unionByName(wx)


def _codes(ts: DataFrame, conds: list[tuple[str, Column]]) -> DataFrame:
    fired = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in conds]))
    return (ts.select("timestamp", F.when(F.size(fired) > 0, fired).otherwise(F.array(F.lit("routine")))
                      .alias("_codes"))
            .select("timestamp", F.explode("_codes").alias("code")))


def authority_recommendations(counts: DataFrame, peaks: DataFrame, dominant: DataFrame,
                              weather: DataFrame) -> DataFrame:
    dom = dominant.select(F.col("borough").alias("_dominant"))
    j = (counts.join(peaks.select("timestamp", F.col("borough").alias("_peak")), "timestamp", "left")
         .withColumn("_one", F.lit(1))
         .join(F.broadcast(dom.withColumn("_one", F.lit(1))), "_one", "left")
         .join(weather.select("timestamp", F.col("precipitation").alias("_p"), F.col("snowfall").alias("_s")),
               "timestamp", "left"))
    return _codes(j, [
        ("high_pressure_cluster", F.col("high") >= 8),
        ("incident_cluster", F.col("active") >= 3),
        ("persistent_peak", F.coalesce(F.col("_peak") == F.col("_dominant"), F.lit(False))),
        ("weather_watch", F.coalesce((F.col("_p") > 0) | (F.col("_s") > 0), F.lit(False))),
    ])


def company_recommendations(counts: DataFrame, quantiles: DataFrame, concentration: DataFrame) -> DataFrame:
    j = (counts.join(quantiles.select("timestamp", "p85"), "timestamp", "left")
         .join(concentration.select("timestamp", "share"), "timestamp", "left"))
    return _codes(j, [
        ("demand_surge", (F.col("high") >= 4)
         | F.coalesce(F.col("p85").isNotNull() & (F.col("max_pred") >= F.col("p85")), F.lit(False))),
        ("pressure_build", F.coalesce(F.col("mean_ratio") >= 1.1, F.lit(False)) | (F.col("elevated") >= 8)
         | (F.col("high") >= 2)),
        ("incident_watch", F.col("active") >= 2),
        ("concentration", F.coalesce(F.col("share") >= 0.38, F.lit(False))),
    ])


def influence_scores(frame: DataFrame) -> DataFrame:
    rain = F.when(F.col("precipitation") > 0, 1).otherwise(0)
    heavy = F.when(F.col("precipitation") >= 5, 1).otherwise(0)
    snow = F.when(F.coalesce(F.col("snowfall"), F.lit(0.0)) > 0, 1).otherwise(0)
    weather = (rain + heavy + snow + F.coalesce(F.col("wind_speed"), F.lit(0.0)) / 10.0).cast("double")
    event = (F.col("event_intensity_score") + F.col("incident_flag") + F.col("road_closure_flag")).cast("double")
    clipped = F.when(F.col("pred").isNotNull(), F.greatest(F.col("pred"), F.lit(0.0)))
    return frame.select("zone_id", "timestamp", weather.alias("weather_influence"),
                        event.alias("event_influence"), clipped.alias("pred_clipped"))
