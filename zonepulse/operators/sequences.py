"""Sequence windows over the dense panel and naive multi-step forecasts.

Windows are built with ``collect_list`` over bounded row frames of the
per-zone window (at most 48 rows each), after projecting to the few columns
they need; complete windows are kept by checking the frame size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.operators.features import zone_window

SEQUENCE_FEATURES = ["pickup_count", "hour_sin", "hour_cos", "dow_sin", "dow_cos", "is_weekend", "is_holiday"]


def horizon_windows(features: DataFrame, history: int = 48, horizon: int = 24) -> DataFrame:
    """48-hour inputs, next-24 targets and last-24 benchmarks per anchor."""
    w = zone_window()
    step = F.array(*[F.col(c).cast("double") for c in SEQUENCE_FEATURES])
    d = features.select("zone_id", "timestamp", step.alias("_step"),
                        F.col("pickup_count").cast("double").alias("_y"))
    d = d.withColumns({
        "input_window": F.collect_list("_step").over(w.rowsBetween(-(history - 1), 0)),
        "target_window": F.collect_list("_y").over(w.rowsBetween(1, horizon)),
        "benchmark_window": F.collect_list("_y").over(w.rowsBetween(-(horizon - 1), 0)),
    })
    d = d.where((F.size("input_window") == history) & (F.size("target_window") == horizon))
    return d.select("zone_id", F.col("timestamp").alias("anchor_timestamp"),
                    F.timestamp_add("HOUR", F.lit(1), F.col("timestamp")).alias("target_start_timestamp"),
                    "input_window", "target_window", "benchmark_window")


def latest_windows(features: DataFrame, history: int = 48) -> DataFrame:
    """Each zone's last ``history`` hours as in ``horizon_windows``; shorter zones omitted."""
    latest = features.groupBy("zone_id").agg(F.max("timestamp").alias("anchor_timestamp"))
    step = F.array(*[F.col(c).cast("double") for c in SEQUENCE_FEATURES])
    rows = features.join(latest, "zone_id").where(F.col("timestamp") > F.timestamp_add("HOUR", F.lit(-history), F.col("anchor_timestamp")))
    found = rows.groupBy("zone_id", "anchor_timestamp").agg(F.sort_array(F.collect_list(F.struct("timestamp", step.alias("step")))).alias("steps"))
    return found.where(F.size("steps") == history).select("zone_id", "anchor_timestamp", F.col("steps.step").alias("input_window"))


def history_windows(frame: DataFrame, feature_cols: list[str], history: int = 24) -> DataFrame:
    """Per zone-hour, the last ``history`` feature rows (time order) labelled
    with the last row's next-hour target; complete windows only."""
    w = zone_window().rowsBetween(-(history - 1), 0)
    step = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in feature_cols])
    d = frame.select("zone_id", "timestamp", step.alias("_step"),
                     F.col("target_pickup_count_next_hour").cast("double").alias("target"))
    d = d.withColumn("window", F.collect_list("_step").over(w))
    return d.where(F.size("window") == history).select("zone_id", "timestamp", "window", "target")


def latest_history(panel: DataFrame, n: int = 48, cutoff=None, value: str = "pickup_count") -> DataFrame:
    """Each zone's last ``n`` values at or before ``cutoff``; shorter zones omitted."""
    p = panel if cutoff is None else panel.where(F.col("timestamp") <= F.lit(cutoff).cast("timestamp_ntz"))
    w = Window.partitionBy("zone_id").orderBy(F.col("timestamp").desc())
    last = p.select("zone_id", "timestamp", value).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    g = last.groupBy("zone_id").agg(
        F.max("timestamp").alias("last_timestamp"),
        F.count(F.lit(1)).alias("_n"),
        F.sort_array(F.collect_list(F.struct("timestamp", F.col(value).alias("v")))).alias("_h"))
    return (g.where(F.col("_n") == n)
            .select("zone_id", "last_timestamp", F.transform("_h", lambda s: s["v"]).alias("history")))


def naive_horizon(history: DataFrame, horizon: int = 24) -> DataFrame:
    """Repeat the last ``horizon`` values as the next ``horizon`` forecasts."""
    return history.select(
        "zone_id", "last_timestamp",
        F.posexplode(F.slice("history", -horizon, horizon)).alias("_pos", "_v")
    ).select("zone_id", (F.col("_pos") + 1).cast("int").alias("step"),
             F.timestamp_add("HOUR", F.col("_pos") + 1, F.col("last_timestamp")).alias("target_timestamp"),
             F.col("_v").cast("double").alias("forecast"))


def _metric_aggs(y: Column, p: Column) -> list[Column]:
    e = p - y
    sse = F.sum(e * e)
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        sse.alias("_sse"), F.max(y).alias("_ymax"), F.min(y).alias("_ymin"),
        F.var_pop(y).alias("_var"),
        (100.0 * F.avg(F.when((F.abs(y) + F.abs(p)) == 0, F.lit(0.0))
                       .otherwise(2.0 * F.abs(e) / (F.abs(y) + F.abs(p))))).alias("smape"),
    ]


def finish_metrics(df: DataFrame) -> DataFrame:
    """R² from SSE and the population variance of y (1 / 0 for constant y)."""
    sst = F.col("_var") * F.col("n")
    r2 = (F.when(F.col("_ymax") == F.col("_ymin"), F.when(F.col("_sse") == 0, 1.0).otherwise(0.0))
          .otherwise(1.0 - F.col("_sse") / sst))
    return df.withColumn("r2", r2).drop("_sse", "_ymax", "_ymin", "_var")


def regression_metrics(df: DataFrame, keys: list[str], y: str = "y", p: str = "p") -> DataFrame:
    """MAE, RMSE, R², sMAPE and n per key group."""
    g = df.groupBy(*keys).agg(*_metric_aggs(F.col(y), F.col(p))) if keys else df.agg(
        *_metric_aggs(F.col(y), F.col(p)))
    return finish_metrics(g).select(*keys, "n", "mae", "rmse", "r2", "smape")


def horizon_metrics(windows: DataFrame) -> DataFrame:
    """Per-step and pooled accuracy of the benchmark window against targets."""
    pairs = windows.select(F.posexplode(F.arrays_zip("target_window", "benchmark_window")).alias("_i", "_z"))
    pairs = pairs.select((F.col("_i") + 1).cast("int").alias("step"),
                         F.col("_z")["target_window"].alias("y"), F.col("_z")["benchmark_window"].alias("p"))
    g = pairs.rollup("step").agg(*_metric_aggs(F.col("y"), F.col("p")), F.grouping("step").alias("_g"))
    out = finish_metrics(g)
    return out.select(F.when(F.col("_g") == 1, F.lit(None)).otherwise(F.col("step")).cast("int").alias("step"),
                      "n", "mae", "rmse", "r2", "smape")


def forecaster_accuracy(scored: DataFrame) -> DataFrame:
    """Errors of each model for every step ahead, and for all steps together (NULL), beside the benchmark's.

    ``scored`` has a row for each model, window and step. ``best`` marks the
    model with the lowest RMSE over all steps, the first by name of equal ones.
    """
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(c).alias("p")) for side, c in
                      (("", "y_pred"), ("benchmark_", "y_pred_benchmark"))])
    pairs = scored.select("model_name", "horizon_step", F.col("y_true").alias("y"), F.inline(sides))
    model, step, side = F.col("model_name"), F.col("horizon_step"), F.col("side")
    errors = finish_metrics(pairs.groupingSets([[model, step, side], [model, side]], model, step, side).agg(
        *_metric_aggs(F.col("y"), F.col("p"))))
    names = ("mae", "rmse", "r2", "smape")
    table = errors.groupBy("model_name", "horizon_step").agg(
        F.max("n").alias("n"), *[F.max(F.when(side == s, F.col(m))).alias(s + m) for s in ("", "benchmark_") for m in names])
    # One row for each model and step.
    lowest = F.min(F.when(step.isNull(), F.struct("rmse", "model_name"))).over(Window.partitionBy(F.lit(0)))
    return table.withColumn("best", model == lowest["model_name"])
