"""Position-based operations over a globally ordered series, done in buckets.

A plain window without ``partitionBy`` moves a whole table into one task.
These helpers number and gap-fill an ordered series by splitting it into
time buckets (months by default): each bucket is handled in its own task and
only a one-row-per-bucket summary is ordered globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_bucket(ts: str) -> Column:
    return F.date_trunc("month", F.col(ts)).cast("timestamp_ntz")


def with_position(df: DataFrame, order_col: str, pos_col: str = "pos",
                  bucket: Column | None = None) -> DataFrame:
    """Add a 0-based global row position by ``order_col`` (unique values).

    Rows are numbered within each bucket; bucket offsets come from the
    running total of the per-bucket counts.
    """
    b = bucket if bucket is not None else month_bucket(order_col)
    d = df.withColumn("_bucket", b)
    counts = d.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    w = Window.partitionBy("_bucket").orderBy(order_col)
    return (d.join(F.broadcast(offsets.select("_bucket", "_offset")), "_bucket")
            .withColumn(pos_col, (F.col("_offset") + F.row_number().over(w) - 1).cast("long"))
            .drop("_bucket", "_offset"))


def interpolate_by_position(df: DataFrame, order_col: str, cols: list[str],
                            bucket: Column | None = None) -> DataFrame:
    """Fill NULLs of ``cols`` linearly by row position along ``order_col``.

    Gaps between two known values are interpolated by position; leading and
    trailing gaps take the nearest known value; an all-NULL column becomes 0.
    No rows are added.
    """
    b = bucket if bucket is not None else month_bucket(order_col)
    d = with_position(df, order_col, "_pos", b).withColumn("_bucket", b)
    wb = Window.partitionBy("_bucket").orderBy("_pos")
    before = wb.rowsBetween(Window.unboundedPreceding, 0)
    after = wb.rowsBetween(0, Window.unboundedFollowing)
    known = {c: F.when(F.col(c).isNotNull(), F.struct(F.col("_pos").alias("p"), F.col(c).alias("v")))
             for c in cols}
    d = d.withColumns({f"_prev_{c}": F.last(k, ignorenulls=True).over(before) for c, k in known.items()})
    d = d.withColumns({f"_next_{c}": F.first(k, ignorenulls=True).over(after) for c, k in known.items()})
    # Carry values across buckets: the last known value of earlier buckets and
    # the first known value of later buckets, from a one-row-per-bucket table.
    summary = d.groupBy("_bucket").agg(
        *[F.max_by(known[c], F.when(F.col(c).isNotNull(), F.col("_pos"))).alias(f"_blast_{c}") for c in cols],
        *[F.min_by(known[c], F.when(F.col(c).isNotNull(), F.col("_pos"))).alias(f"_bfirst_{c}") for c in cols])
    wprev = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    wnext = Window.orderBy("_bucket").rowsBetween(1, Window.unboundedFollowing)
    carry = summary.select(
        "_bucket",
        *[F.last(f"_blast_{c}", ignorenulls=True).over(wprev).alias(f"_cprev_{c}") for c in cols],
        *[F.first(f"_bfirst_{c}", ignorenulls=True).over(wnext).alias(f"_cnext_{c}") for c in cols])
    d = d.join(F.broadcast(carry), "_bucket", "left")
    out = {}
    for c in cols:
        prev = F.coalesce(F.col(f"_prev_{c}"), F.col(f"_cprev_{c}"))
        nxt = F.coalesce(F.col(f"_next_{c}"), F.col(f"_cnext_{c}"))
        span = (nxt["p"] - prev["p"]).cast("double")
        interp = prev["v"] + (nxt["v"] - prev["v"]) * (F.col("_pos") - prev["p"]).cast("double") / span
        out[c] = (F.when(F.col(c).isNotNull(), F.col(c))
                  .when(prev.isNotNull() & nxt.isNotNull(), interp)
                  .when(prev.isNotNull(), prev["v"])
                  .when(nxt.isNotNull(), nxt["v"])
                  .otherwise(F.lit(0.0)))
    drop = ["_pos", "_bucket"] + [f"_{k}_{c}" for c in cols for k in ("prev", "next", "cprev", "cnext")]
    return d.withColumns(out).drop(*drop)
