"""Table profiles and report tables: sizes, duplicates, missing values,
numeric summaries, histograms, hour-of-day profiles, timelines, pivots and
top-zone rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonepulse.functions.columns import one_row_join
from zonepulse.operators.repeats import distinct_rows


def dataset_profile(name: str, df: DataFrame) -> DataFrame:
    """rows, columns and duplicate rows (rows minus distinct rows)."""
    return distinct_rows(df, "_n").agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
                      F.count(F.lit(1)).alias("_distinct")).select(
        F.lit(name).alias("dataset"), "rows", F.lit(len(df.columns)).cast("int").alias("columns"),
        (F.col("rows") - F.col("_distinct")).cast("long").alias("duplicate_rows"))


def missing_profile(name: str, df: DataFrame) -> DataFrame:
    """Missing values (NULL, and NaN for floating columns) per column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        miss = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            miss = miss | F.isnan(c)
        aggs.append(F.count_if(miss).alias(f"m_{len(aggs)}"))
    totals = df.agg(*aggs)
    rows = [F.struct(F.lit(f.name).alias("column"), F.col(f"m_{i + 1}").alias("missing_count"),
                     F.lit(f.dataType.simpleString().lower()).alias("dtype"))
            for i, f in enumerate(df.schema.fields)]
    return totals.select("_rows", F.inline(F.array(*rows))).select(
        F.lit(name).alias("dataset"), "column", F.col("missing_count").cast("long"),
        F.when(F.col("_rows") > 0, 100.0 * F.col("missing_count") / F.col("_rows")).otherwise(0.0)
        .alias("missing_pct"), "dtype")


def quantiles(df: DataFrame, cols: list[str], shares: list[float]) -> DataFrame:
    """Exact quantiles (column, share, value), interpolated between neighbouring values.

    Values are counted first. Totals of narrow value ranges then tell which
    ranges hold a quantile, and only the values of these are put in order, so
    no task holds all values of a column.
    """
    x = F.col("x")
    values = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x"))
                                          for c in cols]))).where(x.isNotNull())
    # Ranges follow the order of the values and are about 1.6% wide; NaN is the highest value.
    place_of = F.when(F.isnan(x), F.lit(2**63 - 1)).otherwise(F.floor(64 * F.signum(x) * F.log1p(F.abs(x))))
    counts = values.groupBy("column", "x").agg(F.count(F.lit(1)).alias("n")).withColumn("range", place_of)
    ascending = Window.partitionBy("column").orderBy("range")
    ranges = counts.groupBy("column", "range").agg(F.sum("n").alias("size")).withColumns({
        "before": F.sum("size").over(ascending) - F.col("size"),
        "total": F.sum("size").over(Window.partitionBy("column"))})
    place = F.col("share") * (F.col("total") - 1)
    holds = lambda size: (F.floor(place) < F.col("before") + size) & (F.ceil(place) >= F.col("before"))
    wanted = ranges.withColumn("share", F.explode(F.array(*map(F.lit, shares)))).where(holds(F.col("size")))
    inside = Window.partitionBy("column", "share", "range").orderBy("x")
    found = (counts.join(F.broadcast(wanted), ["column", "range"])
             .withColumn("before", F.col("before") + F.sum("n").over(inside) - F.col("n")).where(holds(F.col("n"))))
    return found.groupBy("column", "share", "total").agg(F.min("x").alias("low"), F.max("x").alias("high")).select(
        "column", "share", (F.col("low") + (F.col("high") - F.col("low")) * (place - F.floor(place))).alias("value"))


def numeric_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c)
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"std{i}"),
                 F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}")]
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("count"), F.col(f"mean{i}").alias("mean"),
                     F.col(f"std{i}").alias("std"), F.col(f"min{i}").cast("double").alias("min"),
                     F.col(f"max{i}").cast("double").alias("max")) for i, c in enumerate(cols)]
    quartiles = quantiles(df, cols, [0.25, 0.5, 0.75]).groupBy("column").agg(
        *[F.max(F.when(F.col("share") == q / 100, F.col("value"))).alias(f"p{q}") for q in (25, 50, 75)])
    return df.agg(*aggs).select(F.inline(F.array(*rows))).join(F.broadcast(quartiles), "column", "left").select(
        "column", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def histogram(values: DataFrame, variable: str, bins: int) -> DataFrame:
    """Equal-width bins over [min, max] (max in the last bin); every bin
    appears. ``values`` has one column ``x`` (NULLs skipped)."""
    v = values.where(F.col("x").isNotNull())
    stats = v.agg(F.min("x").alias("_lo0"), F.max("x").alias("_hi0"))
    same = F.col("_lo0") == F.col("_hi0")
    stats = stats.select(F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
                         F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
    stats = stats.where(F.col("_lo").isNotNull()).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    edge = lambda i: F.col("_lo") + i * F.col("_w")
    near = F.floor((F.col("x") - F.col("_lo")) / F.col("_w"))
    # The edges decide: the quotient may be rounded across one.
    exact = F.when(F.col("x") < edge(near), near - 1).when(F.col("x") >= edge(near + 1), near + 1).otherwise(near)
    b = F.greatest(F.lit(0), F.least(exact, F.lit(bins - 1))).cast("int")
    counts = (one_row_join(v, stats).select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    grid = one_row_join(v.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")), stats)
    return (grid.join(counts, "bin", "left")
            .select(F.lit(variable).alias("variable"), "bin",
                    (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lo_edge"),
                    (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("hi_edge"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def hour_of_day_profile(panel: DataFrame, mapped_collisions: DataFrame) -> DataFrame:
    hours = panel.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    demand = panel.groupBy(F.hour("timestamp").alias("hour")).agg(F.avg("pickup_count").alias("mean_pickups"))
    inc = mapped_collisions.groupBy(F.hour("timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("_n"))
    return (hours.join(demand, "hour", "left").join(inc, "hour", "left")
            .select("hour", "mean_pickups", F.coalesce("_n", F.lit(0)).cast("long").alias("incidents")))


def demand_event_timeline(frame: DataFrame) -> DataFrame:
    return frame.groupBy("timestamp").agg(
        F.sum("pickup_count").cast("long").alias("pickups"),
        F.sum("zone_incident_count").cast("long").alias("incidents"),
        F.avg("event_intensity_score").alias("mean_intensity"),
        F.avg("disruption_score").alias("mean_disruption"))


def zone_hour_pivot(panel: DataFrame, top_n: int = 15) -> DataFrame:
    """Mean pickups by hour of day for the busiest zone names (ids sharing
    a name merged)."""
    named = panel.where(F.col("zone_name").isNotNull())
    totals = named.groupBy("zone_name").agg(F.sum("pickup_count").cast("long").alias("total"))
    top = totals.orderBy(F.col("total").desc(), F.col("zone_name")).limit(top_n)
    rows = named.join(F.broadcast(top.select("zone_name")), "zone_name", "left_semi")
    piv = (rows.withColumn("_h", F.hour("timestamp")).groupBy("zone_name")
           .pivot("_h", list(range(24))).agg(F.avg("pickup_count")))
    return top.join(piv, "zone_name").select(
        "zone_name", "total", *[F.coalesce(F.col(str(h)), F.lit(0.0)).alias(f"h{h}") for h in range(24)])


def top_zones(panel: DataFrame, mapped_collisions: DataFrame, zones: DataFrame,
              n_pickups: int = 15, n_incidents: int = 20) -> DataFrame:
    z = F.broadcast(zones.select("zone_id", "zone_name"))
    p = panel.groupBy("zone_id").agg(F.sum("pickup_count").cast("long").alias("total"))
    i = (mapped_collisions.where(F.col("zone_id").isNotNull()).groupBy("zone_id")
         .agg(F.count(F.lit(1)).cast("long").alias("total")).where(F.col("total") > 0))
    w = Window.partitionBy("ranking").orderBy(F.col("total").desc(), F.col("zone_id"))
    both = (p.withColumn("ranking", F.lit("pickups")).unionByName(i.withColumn("ranking", F.lit("incidents")))
            .withColumn("rank", F.row_number().over(w).cast("int")))
    both = both.where(((F.col("ranking") == "pickups") & (F.col("rank") <= n_pickups))
                      | ((F.col("ranking") == "incidents") & (F.col("rank") <= n_incidents)))
    return both.join(z, "zone_id", "left").select("ranking", "rank", "zone_id", "zone_name", "total")


def panel_overview(scopes: list[tuple[str, DataFrame]]) -> DataFrame:
    out = None
    for name, df in scopes:
        s = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("zone_id").alias("zones"),
                   F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
                   F.count_distinct("timestamp").alias("timestamps")).select(F.lit(name).alias("scope"), "*")
        out = s if out is None else out.unionByName(s)
    return out


def missing_by_group(df: DataFrame, stage: str, groups: dict[str, dict[str, str]]) -> DataFrame:
    """Rows and missing (NULL or NaN) values of each column; ``groups`` maps group, column and reported name."""
    columns = [(g, c, name) for g, cs in groups.items() for c, name in cs.items()]
    missing = lambda c: F.count_if(F.col(c).isNull() | (F.isnan(c) if df.schema[c].dataType.typeName() in ("double", "float") else F.lit(False)))
    totals = df.agg(F.count(F.lit(1)).alias("rows"), *[missing(c).alias(f"m{i}") for i, (_, c, _) in enumerate(columns)])
    rows = [F.struct(F.lit(g).alias("feature_group"), F.lit(name).alias("column"), F.col(f"m{i}").alias("missing_count"))
            for i, (g, _, name) in enumerate(columns)]
    return totals.select("rows", F.inline(F.array(*rows))).select(F.lit(stage).alias("stage"), "feature_group", "column", "rows", "missing_count")
