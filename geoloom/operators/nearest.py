"""Nearest-neighbour join without a distance limit.

Targets are bucketed on a grid; each query point meets the targets of its
3 x 3 block of cells.  A best candidate closer than the guaranteed gap to
anything outside the block is final.  Unresolved points retry on a grid four
times coarser.  Points that are still open after a few grids lie far from most
targets, and wider blocks would hold too many; they search a tree of cells from
the top and follow only the cells that can hold a nearer target than one
already known.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoloom.functions.geo import EARTH_RADIUS_M, haversine_m
from geoloom.session import cut_lineage, stored

NEIGHBOURS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


# Least levels of the tree of cells; a cell has 4 x 4 smaller ones, and the
# smallest are then about 0.006 degrees wide.
TREE_DEPTH = 8
TREE_SIDE_DEG = 361.0
# Side of the smallest cells, in degrees.
SMALLEST_CELL_DEG = 1e-5


def cell_of_one_target(targets: DataFrame) -> float:
    """The side in degrees of a cell that holds about one of the ``targets``
    (``_tx``, ``_ty``), so that a point meets as few of many as of some."""
    span = lambda c: F.max(c) - F.min(c)
    row = targets.agg(F.count(F.lit(1)).alias("n"), (span("_tx") * span("_ty")).alias("area")).first()
    side = math.sqrt((row.area or 0.0) / max(row.n, 1))
    return side if SMALLEST_CELL_DEG < side < TREE_SIDE_DEG else SMALLEST_CELL_DEG


def gap_around(cell_deg: float, lat: str = "lat") -> Column:
    """Metres from a point to anything outside the 3 x 3 block of cells around
    it, at least.

    Such a target is at least one cell away in latitude or longitude; the gap
    is the way to the nearest point of the meridian one cell away, which
    shrinks with the point's latitude.
    """
    away = math.sin(math.radians(min(cell_deg, 90.0)))
    return 0.99 * EARTH_RADIUS_M * F.asin(away * F.cos(F.radians(lat)))


def _gap_to_box() -> Column:
    """Metres from ``lon, lat`` to the box ``x0, x1, y0, y1``, at least.

    The way to the box crosses its nearest parallel and its nearest meridian,
    which may lie on the other side of the 180th.
    """
    lon, lat = F.col("lon"), F.col("lat")
    up = F.greatest(F.col("y0") - lat, lat - F.col("y1"), F.lit(0.0))
    east = F.greatest(F.col("x0") - lon, lon - F.col("x1"), F.lit(0.0))
    around = 360 - F.greatest(F.abs(F.col("x0") - lon), F.abs(F.col("x1") - lon))
    side = F.radians(F.least(east, F.greatest(around, F.lit(0.0)), F.lit(90.0)))
    # A little less, so that rounding never hides an equally near target.
    return 0.999999 * EARTH_RADIUS_M * F.greatest(F.radians(up), F.asin(F.cos(F.radians(lat)) * F.sin(side))) - 0.001


def _search_tree(points: DataFrame, keys: list[str], targets: DataFrame, depth: int = TREE_DEPTH) -> DataFrame:
    """``keys, dist_m, _tid`` of the nearest of the ``targets`` (``_tid, _tx,
    _ty``) for points at any distance from them."""
    smallest = TREE_SIDE_DEG / 4 ** depth
    # Of the targets at one spot only the lowest id can be the answer.
    spots = stored(targets.groupBy("_tx", "_ty").agg(F.min("_tid").alias("_tid")).withColumns({
        "gx": F.floor((F.col("_tx") + 180) / smallest).cast("long"), "gy": F.floor((F.col("_ty") + 90) / smallest).cast("long")}))
    cells = stored(spots.groupBy("gx", "gy").agg(
        F.min("_tx").alias("x0"), F.max("_tx").alias("x1"), F.min("_ty").alias("y0"), F.max("_ty").alias("y1"),
        F.min(F.struct("_tx", "_ty")).alias("one")))
    open_cells = points.select(*keys, "lon", "lat", F.lit(0).cast("long").alias("ux"), F.lit(0).cast("long").alias("uy"))
    for level in range(1, depth + 1):
        up = lambda c, levels: F.shiftright(c, 2 * levels)
        at = cells.groupBy(up("gx", depth - level).alias("gx"), up("gy", depth - level).alias("gy")).agg(
            F.min("x0").alias("x0"), F.max("x1").alias("x1"), F.min("y0").alias("y0"), F.max("y1").alias("y1"),
            F.min("one").alias("one")).withColumns({"ux": up("gx", 1), "uy": up("gy", 1)})
        # One target of each cell shows how near the nearest is at most.
        known = F.min(haversine_m("lon", "lat", "one._tx", "one._ty")).over(Window.partitionBy(*keys))
        near = open_cells.join(at, ["ux", "uy"]).withColumn("_known", known).filter(_gap_to_box() <= F.col("_known"))
        open_cells = cut_lineage(near.select(*keys, "lon", "lat", F.col("gx").alias("ux"), F.col("gy").alias("uy")))
    met = open_cells.join(spots.withColumnsRenamed({"gx": "ux", "gy": "uy"}), ["ux", "uy"])
    best = met.groupBy(*keys).agg(F.min(F.struct(haversine_m("lon", "lat", "_tx", "_ty").alias("dist_m"), "_tid")).alias("b"))
    return best.select(*keys, "b.dist_m", "b._tid")


def nearest_target(points: DataFrame, keys: list[str], targets: DataFrame, target_id: str,
                   start_cell_deg: float | None = None, grids: int = 3) -> DataFrame:
    """For each point row ``(keys, lon, lat)``, the nearest target
    ``(target_id, lon, lat)`` by haversine distance, ties to the lowest id.

    Returns ``keys, target_id, dist_m``; points are dropped only when there
    are no targets at all.  The first grid has cells of ``start_cell_deg``, or
    else of about one target.
    """
    # Of the targets at one spot only the lowest id can be the answer.
    tg = stored(targets.groupBy(F.col("lon").alias("_tx"), F.col("lat").alias("_ty")).agg(F.min(target_id).alias("_tid")))
    remaining = points.select(*keys, "lon", "lat")
    offs = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in NEIGHBOURS])
    found = []
    cell = smallest = start_cell_deg or cell_of_one_target(tg)
    for _ in range(grids):
        gap = gap_around(cell)
        t = tg.select("*", F.floor(F.col("_tx") / cell).cast("long").alias("gx"),
                      F.floor(F.col("_ty") / cell).cast("long").alias("gy"))
        q = remaining.select(*keys, "lon", "lat", F.explode(offs).alias("o")).select(
            *keys, "lon", "lat",
            (F.floor(F.col("lon") / cell).cast("long") + F.col("o.dx")).alias("gx"),
            (F.floor(F.col("lat") / cell).cast("long") + F.col("o.dy")).alias("gy"))
        j = q.join(t, ["gx", "gy"]).withColumn("dist_m", haversine_m("lon", "lat", "_tx", "_ty"))
        best = j.groupBy(*keys).agg(F.min(F.struct("dist_m", "_tid")).alias("b"), F.min(gap).alias("gap"))
        best = best.filter(F.col("b.dist_m") < F.col("gap"))
        done = cut_lineage(best.select(*keys, F.col("b._tid").alias(target_id), F.col("b.dist_m").alias("dist_m")))
        found.append(done)
        remaining = cut_lineage(remaining.join(done.select(*keys), keys, "left_anti"))
        if remaining.isEmpty():
            break
        cell *= 4
    else:
        depth = max(TREE_DEPTH, math.ceil(math.log(TREE_SIDE_DEG / smallest, 4)))
        found.append(_search_tree(remaining, keys, tg, depth).withColumnRenamed("_tid", target_id).select(*keys, target_id, "dist_m"))
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out
