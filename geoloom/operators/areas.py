"""Joins of points and trajectories with polygon areas.

Areas are a city-sized reference table.  Each area is indexed by the cells
of a coarse grid its bounding box covers; points compute their cell by
arithmetic and meet only the areas indexed there, so the join is an
equi-join on cell keys (the area side broadcast after a size check), and
the exact test runs on the few candidates with integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.functions.planar import (
    POLY_SCALE, on_boundary_sql, point_in_parts_sql, scaled, segments_cross_sql,
)
from geoloom.operators.joins import join_reference

# Side of the area index cells, in degrees.
INDEX_CELL_DEG = 0.01


def area_index(areas: DataFrame, cell: float = INDEX_CELL_DEG) -> DataFrame:
    """One row per (index cell, area) for every cell the area's box covers."""
    gx = F.sequence(F.floor(F.col("xmin") / cell).cast("long"), F.floor(F.col("xmax") / cell).cast("long"))
    gy = F.sequence(F.floor(F.col("ymin") / cell).cast("long"), F.floor(F.col("ymax") / cell).cast("long"))
    return areas.withColumn("gx", F.explode(gx)).withColumn("gy", F.explode(gy))


def points_in_areas(points: DataFrame, areas: DataFrame, with_boundary: bool = False,
                    cell: float = INDEX_CELL_DEG) -> DataFrame:
    """Pairs of point rows and areas holding them: inside or on the boundary
    and not strictly inside a hole.  Adds the area columns ``area_id,
    area_version`` (and ``on_boundary`` when asked)."""
    idx = area_index(areas.select("area_id", "area_version", "sparts", "xmin", "ymin", "xmax", "ymax"), cell)
    idx = idx.select("gx", "gy", "area_id", "area_version", "sparts")
    p = points.withColumns({
        "gx": F.floor(F.col("lon") / cell).cast("long"), "gy": F.floor(F.col("lat") / cell).cast("long"),
        "_px": scaled("lon"), "_py": scaled("lat"),
    })
    j = join_reference(p, idx, ["gx", "gy"])
    j = j.filter(F.expr(point_in_parts_sql("sparts", "_px", "_py")))
    if with_boundary:
        j = j.withColumn("on_boundary", F.expr(on_boundary_sql("sparts", "_px", "_py")))
    return j.drop("gx", "gy", "_px", "_py", "sparts")


def with_area_of(points: DataFrame, areas: DataFrame, lon: str, lat: str, out: str,
                 cell: float = INDEX_CELL_DEG) -> DataFrame:
    """``points`` with the id of the area that holds the position ``lon, lat``
    as ``out``: one row per such area, or one with null if there is none."""
    idx = area_index(areas.select(F.col("area_id").alias(out), "sparts", "xmin", "ymin", "xmax", "ymax"), cell)
    idx = idx.select(F.col("gx").alias("_gx"), F.col("gy").alias("_gy"), out, "sparts")
    p = points.withColumns({
        "_cx": F.floor(F.col(lon) / cell).cast("long"), "_cy": F.floor(F.col(lat) / cell).cast("long"),
        "_px": scaled(lon), "_py": scaled(lat),
    })
    holds = (F.col("_cx") == F.col("_gx")) & (F.col("_cy") == F.col("_gy")) & F.expr(point_in_parts_sql("sparts", "_px", "_py"))
    return p.join(idx, holds, "left").drop("_cx", "_cy", "_gx", "_gy", "_px", "_py", "sparts")


def polygon_edges(areas: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ring edge of each area: ``keys, ex0, ey0, ex1, ey1`` in
    1e-7 degree integers (from ``sparts``)."""
    rings = areas.select(*keys, F.explode("sparts").alias("_part")).select(*keys, F.explode("_part").alias("_r"))
    edge = F.expr("zip_with(slice(_r, 1, size(_r) - 1), slice(_r, 2, size(_r) - 1),"
                  " (a, b) -> named_struct('ex0', a.x, 'ey0', a.y, 'ex1', b.x, 'ey1', b.y))")
    return rings.select(*keys, F.inline(edge))


def path_segments(packed: DataFrame, keys: list[str]) -> DataFrame:
    """One row per segment between consecutive points of a packed path:
    ``keys, sx0, sy0, sx1, sy1`` in 1e-7 degree integers."""
    seg = F.expr("zip_with(slice(pts, 1, size(pts) - 1), slice(pts, 2, size(pts) - 1), (a, b) -> named_struct("
                 "'sx0', cast(round(a.lon * 10000000D) as bigint), 'sy0', cast(round(a.lat * 10000000D) as bigint),"
                 " 'sx1', cast(round(b.lon * 10000000D) as bigint), 'sy1', cast(round(b.lat * 10000000D) as bigint)))")
    return packed.select(*keys, F.inline(seg))


def _box_cells(x0: str, y0: str, x1: str, y1: str, cell: int) -> list:
    """Explode-ready sequences of the grid cells a box covers (cell side in
    1e-7 degree units)."""
    return [F.sequence(F.floor(F.least(x0, x1) / cell).cast("long"), F.floor(F.greatest(x0, x1) / cell).cast("long")),
            F.sequence(F.floor(F.least(y0, y1) / cell).cast("long"), F.floor(F.greatest(y0, y1) / cell).cast("long"))]


def trajectories_meeting_areas(packed: DataFrame, areas: DataFrame, keys: list[str],
                               cell_deg: float = INDEX_CELL_DEG) -> DataFrame:
    """Distinct pairs ``keys, area_id, area_version`` of packed paths and the
    areas they meet (some segment intersects the polygon, boundary included).

    A connected path that touches no polygon edge lies wholly inside or
    wholly outside each part, so the test splits into two joins:

    * segments against ring edges, both indexed by the grid cells their
      boxes cover; the exact crossing test is plain long arithmetic on
      joined rows, so it runs in generated code;
    * the first point of each path (paths with a segment) against the
      areas holding it.
    """
    cell = int(round(cell_deg * POLY_SCALE))
    area_keys = ["area_id", "area_version"]
    segs = path_segments(packed, keys)
    sgx, sgy = _box_cells("sx0", "sy0", "sx1", "sy1", cell)
    segs = segs.withColumn("gx", F.explode(sgx)).withColumn("gy", F.explode(sgy))
    edges = polygon_edges(areas, area_keys)
    egx, egy = _box_cells("ex0", "ey0", "ex1", "ey1", cell)
    edges = edges.withColumn("gx", F.explode(egx)).withColumn("gy", F.explode(egy))
    j = join_reference(segs, edges, ["gx", "gy"])
    cross = segments_cross_sql(("sx0", "sy0"), ("sx1", "sy1"), ("ex0", "ey0"), ("ex1", "ey1"))
    crossing = j.filter(F.expr(cross)).select(*keys, *area_keys)
    firsts = packed.filter(F.size("pts") >= 2).select(
        *keys, F.expr("try_element_at(pts, 1).lon").alias("lon"), F.expr("try_element_at(pts, 1).lat").alias("lat"))
    inside = points_in_areas(firsts, areas, cell=cell_deg).select(*keys, *area_keys)
    return crossing.unionByName(inside).dropDuplicates([*keys, *area_keys])
