"""Point-in-polygon assignment of points to zones.

Polygons are indexed by a regular grid: every grid cell that a zone's
bounding box touches lists that zone as a candidate. The cell index is one
row per cell (bounded by the shape catalogue), so it is broadcast and each
point is matched to its single cell with a map-side equi-join; no point is
shuffled. The exact test is an even-odd ray-crossing count over all rings of
a candidate (later rings are holes or extra parts); points on an edge or a
vertex belong to no zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_CELL = 0.01  # degrees


def _ring_state(px: Column, py: Column, ring: Column) -> Column:
    """struct(odd, edge): crossing parity of a horizontal ray and whether the
    point lies on the ring."""
    n = F.size(ring)

    def step(acc, i):
        a = F.element_at(ring, i)
        b = F.element_at(ring, i + 1)
        x1, y1, x2, y2 = a["x"], a["y"], b["x"], b["y"]
        straddles = (y1 > py) != (y2 > py)
        x_at = x1 + F.try_divide((py - y1) * (x2 - x1), (y2 - y1))
        crosses = F.when(straddles, px < x_at).otherwise(F.lit(False))
        cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
        on_seg = ((cross == 0) & (px >= F.least(x1, x2)) & (px <= F.greatest(x1, x2))
                  & (py >= F.least(y1, y2)) & (py <= F.greatest(y1, y2)))
        return F.struct((acc["odd"] != crosses).alias("odd"), (acc["edge"] | on_seg).alias("edge"))

    init = F.struct(F.lit(False).alias("odd"), F.lit(False).alias("edge"))
    return F.aggregate(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))), init,
                       lambda acc, i: F.when(i < n, step(acc, i)).otherwise(acc))


def strictly_inside(px: Column, py: Column, rings: Column) -> Column:
    """True when the point is strictly inside an odd number of rings and on
    none of their edges."""
    states = F.transform(rings, lambda r: _ring_state(px, py, r))
    odd_count = F.aggregate(states, F.lit(0), lambda acc, s: acc + F.when(s["odd"], 1).otherwise(0))
    on_edge = F.exists(states, lambda s: s["edge"])
    return ((odd_count % 2) == 1) & ~on_edge


def cell_index(shapes: DataFrame, cell: float = DEFAULT_CELL) -> DataFrame:
    """One row per grid cell with the zones whose bounding box touches it."""
    pts = F.flatten("rings")
    box = shapes.select(
        "zone_id", "rings",
        F.array_min(F.transform(pts, lambda p: p["x"])).alias("x0"),
        F.array_max(F.transform(pts, lambda p: p["x"])).alias("x1"),
        F.array_min(F.transform(pts, lambda p: p["y"])).alias("y0"),
        F.array_max(F.transform(pts, lambda p: p["y"])).alias("y1"),
    ).where(F.col("x0").isNotNull())
    cells = box.select(
        "zone_id", "rings",
        F.explode(F.sequence(F.floor(F.col("x0") / cell), F.floor(F.col("x1") / cell))).alias("cx"),
        F.col("y0"), F.col("y1"))
    cells = cells.select(
        "zone_id", "rings", "cx",
        F.explode(F.sequence(F.floor(F.col("y0") / cell), F.floor(F.col("y1") / cell))).alias("cy"))
    return (cells.groupBy("cx", "cy")
            .agg(F.collect_list(F.struct("zone_id", "rings")).alias("candidates")))


def assign_zone(points: DataFrame, shapes: DataFrame, x: str = "longitude", y: str = "latitude",
                out: str = "zone_id", cell: float = DEFAULT_CELL) -> DataFrame:
    """Add ``out``: the zone strictly containing (x, y), else NULL.

    If overlapping shapes both contain a point, the lowest zone id wins.
    """
    idx = F.broadcast(cell_index(shapes, cell).withColumnRenamed("cx", "_cx").withColumnRenamed("cy", "_cy"))
    p = points.withColumns({
        "_cx": F.when(F.col(x).isNotNull() & F.col(y).isNotNull(), F.floor(F.col(x) / cell)),
        "_cy": F.when(F.col(x).isNotNull() & F.col(y).isNotNull(), F.floor(F.col(y) / cell)),
    })
    joined = p.join(idx, ["_cx", "_cy"], "left")
    px, py = F.col(x), F.col(y)
    hits = F.filter(F.coalesce(F.col("candidates"), F.array()),
                    lambda c: strictly_inside(px, py, c["rings"]))
    zone = F.array_min(F.transform(hits, lambda c: c["zone_id"]))
    return joined.withColumn(out, zone.cast("int")).drop("_cx", "_cy", "candidates")
