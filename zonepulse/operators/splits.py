"""Time-ordered splits, expanding folds and even timestamp thinning.

Only the table of distinct timestamps (one row per hour of the span) is
ordered; it is numbered in month buckets and joined back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.columns import one_row_join
from zonepulse.operators.ordering import with_position


def indexed_times(rows: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Distinct times with a 0-based index and the row count at each."""
    per = rows.groupBy(ts).agg(F.count(F.lit(1)).alias("rows"))
    return with_position(per, ts, "time_index")


def time_split(rows: DataFrame, train: float = 0.7, validation: float = 0.15) -> DataFrame:
    """train / validation / test by time order: a = max(1, floor(train n)),
    b = max(a + 1, floor((train + validation) n))."""
    idx = indexed_times(rows)
    n = idx.agg(F.count(F.lit(1)).alias("_n"))
    a = F.greatest(F.lit(1), F.floor(F.col("_n").cast("double") * train))
    b = F.greatest(a + 1, F.floor(F.col("_n").cast("double") * (train + validation)))
    bounds = n.select(a.alias("_a"), b.alias("_b"))
    j = one_row_join(idx, bounds)
    split = (F.when(F.col("time_index") < F.col("_a"), F.lit("train"))
             .when(F.col("time_index") < F.col("_b"), F.lit("validation"))
             .otherwise(F.lit("test")))
    return j.select("timestamp", split.alias("split"), F.col("time_index").cast("long"), F.col("rows").cast("long"))


def expanding_folds(splits: DataFrame, k: int = 3) -> DataFrame:
    """Expanding-window folds over train + validation times."""
    tv = splits.where(F.col("split").isin("train", "validation")).select("timestamp")
    idx = with_position(tv, "timestamp", "_i")
    n = idx.agg(F.count(F.lit(1)).alias("_n")).select("_n", F.floor(F.col("_n") / (k + 1)).alias("_m"))
    j = one_row_join(idx, n).withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    start = F.col("_n") - (k - F.col("fold")) * F.col("_m")
    end = F.col("_n") - (k - F.col("fold") - 1) * F.col("_m")
    j = j.where(F.col("_i") < end)
    return j.select(F.col("fold").cast("int"), "timestamp",
                    F.when(F.col("_i") >= start, F.lit("validate")).otherwise(F.lit("train")).alias("role"))


def thin_timestamps(rows: DataFrame, cap: int = 80_000) -> DataFrame:
    """Keep every row at evenly spaced timestamps when rows exceed ``cap``.

    c = min(max(2, floor(cap / zones)), u) indexes floor(j (u-1) / (c-1)).
    """
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("timestamp").alias("u"),
                     F.count_distinct("zone_id").alias("z")).first()
    if stats["n"] <= cap:
        return rows
    u, z = stats["u"], stats["z"]
    c = min(max(2, cap // z), u)
    picks = rows.sparkSession.range(c).select(
        F.expr(f"id * {u - 1} div {max(c - 1, 1)}").cast("long").alias("time_index"))
    idx = indexed_times(rows).select("timestamp", "time_index")
    keep = idx.join(F.broadcast(picks.distinct()), "time_index", "left_semi").select("timestamp")
    return rows.join(F.broadcast(keep), "timestamp", "left_semi")


def seasonal_naive(ready: DataFrame, splits: DataFrame, lag: str = "pickup_count_lag_24") -> DataFrame:
    """Predict the target from the lag column; missing lags take the train
    mean target; negative predictions become 0. Validation and test rows."""
    j = ready.join(splits.select("timestamp", "split"), "timestamp")
    mean = j.where(F.col("split") == "train").agg(
        F.avg(F.col("target_pickup_count_next_hour").cast("double")).alias("_mean"))
    j = one_row_join(j.where(F.col("split") != "train"), mean)
    pred = F.coalesce(F.col(lag).cast("double"), F.col("_mean"))
    return j.select("zone_id", "timestamp", "split",
                    F.col("target_pickup_count_next_hour").cast("double").alias("actual"),
                    F.when(pred < 0, F.lit(0.0)).otherwise(pred).alias("prediction"))
