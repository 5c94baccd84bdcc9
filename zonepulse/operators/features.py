"""Panel features: calendar, cyclic and holiday columns, lags, rolling
statistics, the next-hour target and model-ready row selection.

All per-zone features are window functions over ``partitionBy(zone_id)``
ordered by time; the panel has the same number of rows for every zone, so
these partitions are even regardless of trip skew.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.columns import safe_ratio
from zonepulse.functions.holidays import holiday_dates

LAGS = [1, 2, 3, 24, 168]
ROLL_MEANS = [3, 6, 24, 168]
ROLL_STDS = [24, 168]
RUSH_HOURS = [7, 8, 9, 16, 17, 18, 19]


def zone_window(key: str = "zone_id", order: str = "timestamp") -> Window:
    return Window.partitionBy(key).orderBy(order)


def calendar_columns(ts: str = "timestamp") -> dict[str, Column]:
    """Calendar and cyclic features of a wall-clock time (Monday is 0)."""
    t = F.col(ts)
    hour = F.hour(t)
    dow = F.weekday(t)
    two_pi = 2.0 * math.pi
    return {
        "hour": hour.cast("int"),
        "day_of_week": dow.cast("int"),
        "day_of_month": F.dayofmonth(t).cast("int"),
        "month": F.month(t).cast("int"),
        "week_of_year": F.weekofyear(t).cast("int"),
        "is_weekend": F.when(dow >= 5, 1).otherwise(0).cast("int"),
        "is_rush_hour": F.when(hour.isin(RUSH_HOURS), 1).otherwise(0).cast("int"),
        "hour_sin": F.sin(F.lit(two_pi) * hour / 24.0),
        "hour_cos": F.cos(F.lit(two_pi) * hour / 24.0),
        "dow_sin": F.sin(F.lit(two_pi) * dow / 7.0),
        "dow_cos": F.cos(F.lit(two_pi) * dow / 7.0),
    }


def add_calendar_features(df: DataFrame, first_year: int, last_year: int,
                          ts: str = "timestamp") -> DataFrame:
    """Add calendar, cyclic and ``is_holiday`` columns.

    The holiday table covers ``first_year - 1 .. last_year + 1`` (eleven rows
    a year) and is broadcast.
    """
    hol = holiday_dates(df.sparkSession, first_year - 1, last_year + 1)
    hol = F.broadcast(hol.select(F.col("holiday_date").alias("_hd")).distinct()
                      .withColumn("_hol", F.lit(1)))
    out = df.withColumns(calendar_columns(ts)).withColumn("_d", F.to_date(F.col(ts)))
    out = out.join(hol, out["_d"] == hol["_hd"], "left")
    return out.withColumn("is_holiday", F.coalesce("_hol", F.lit(0)).cast("int")).drop("_d", "_hd", "_hol")


def lag_columns(value: str = "pickup_count", lags=LAGS) -> dict[str, Column]:
    w = zone_window()
    return {f"{value}_lag_{k}": F.lag(value, k).over(w) for k in lags}


def rolling_columns(value: str = "pickup_count", means=ROLL_MEANS, stds=ROLL_STDS) -> dict[str, Column]:
    """Trailing means / sample stds over the k rows before each row; NULL
    until k earlier rows exist."""
    out = {}
    for k in sorted(set(means) | set(stds)):
        w = zone_window().rowsBetween(-k, -1)
        full = F.count(value).over(w) == k
        if k in means:
            out[f"{value}_roll_mean_{k}"] = F.when(full, F.avg(value).over(w))
        if k in stds:
            out[f"{value}_roll_std_{k}"] = F.when(full, F.stddev_samp(value).over(w))
    return out


def target_columns(value: str = "pickup_count") -> dict[str, Column]:
    return {"target_pickup_count_next_hour": F.lead(value, 1).over(zone_window())}


def add_demand_features(panel: DataFrame) -> DataFrame:
    """Lags, rolling stats, target and demand pressure ratio in one window pass."""
    cols = {**lag_columns(), **rolling_columns(), **target_columns()}
    out = panel.withColumns(cols)
    return out.withColumn("demand_pressure_ratio",
                          safe_ratio(F.col("target_pickup_count_next_hour").cast("double"),
                                     "pickup_count_roll_mean_24"))


def model_ready(features: DataFrame) -> DataFrame:
    """Rows with every lag and a next-hour target (drops each zone's first
    168 rows and its last row)."""
    cond = F.col("target_pickup_count_next_hour").isNotNull()
    for k in LAGS:
        cond = cond & F.col(f"pickup_count_lag_{k}").isNotNull()
    return features.where(cond)
