"""Regular grids and time slots: cell tables and allocation by arithmetic.

A grid is ``nx x ny`` closed cells of ``w x h`` micro-degrees from an origin;
coordinates are compared as integer micro-degrees so cell edges are exact.
Closed cells share their edges, so an item on an edge belongs to both.

Allocation never joins items to a cell table: candidate cells come from an
item's bounding box by arithmetic and an exact test keeps the ones met, all
inside the item's row (no shuffle); only the final counts are aggregated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions.planar import segment_meets_rect_sql, ring_odd_sql


@dataclass(frozen=True)
class Grid:
    x0: int  # west edge, micro-degrees
    y0: int  # south edge, micro-degrees
    w: int  # cell width, micro-degrees
    nx: int
    ny: int
    height: int | None = None  # cell height, micro-degrees; as the width if absent

    @property
    def h(self) -> int:
        return self.height or self.w

    def cells(self, spark: SparkSession) -> DataFrame:
        """All cells ``(cx, cy)`` as integers."""
        return spark.range(self.nx * self.ny).select(
            (F.col("id") % self.nx).cast("int").alias("cx"), (F.col("id") / self.nx).cast("int").alias("cy"))

    def _lo(self, v: str, origin: int, side: int) -> str:
        # First cell whose closed range reaches v.
        return f"greatest(0, cast(ceil(({v} - {origin}) / {side}.0) as int) - 1)"

    def _hi(self, v: str, origin: int, side: int, n: int) -> str:
        # Last cell whose closed range starts at or before v.
        return f"least({n - 1}, cast(floor(({v} - {origin}) / {side}.0) as int))"

    def candidates_sql(self, xmin: str, ymin: str, xmax: str, ymax: str) -> str:
        """Cells whose closed rectangle meets the closed box (micro-degrees)."""
        cx0, cx1 = self._lo(xmin, self.x0, self.w), self._hi(xmax, self.x0, self.w, self.nx)
        cy0, cy1 = self._lo(ymin, self.y0, self.h), self._hi(ymax, self.y0, self.h, self.ny)
        return (f"if({cx0} <= {cx1} AND {cy0} <= {cy1}, flatten(transform(sequence({cx0}, {cx1}), cx -> "
                f"transform(sequence({cy0}, {cy1}), cy -> named_struct('cx', cx, 'cy', cy)))), "
                f"array())")

    def rect_sql(self, c: str) -> tuple[str, str, str, str]:
        """Closed rectangle of cell struct ``c`` in micro-degrees."""
        return (f"({self.x0}L + {self.w}L * {c}.cx)", f"({self.y0}L + {self.h}L * {c}.cy)",
                f"({self.x0}L + {self.w}L * ({c}.cx + 1))", f"({self.y0}L + {self.h}L * ({c}.cy + 1))")


# The city analysis grid: 20 x 15 cells of 0.02 degrees from (10.00, 44.00).
CITY_GRID = Grid(10_000_000, 44_000_000, 20_000, 20, 15)


def micro_points_sql(pts: str) -> str:
    """Packed points with micro-degree ``x, y`` and time ``t``."""
    return (f"transform({pts}, p -> named_struct('x', cast(round(p.lon * 1000000D) as bigint),"
            f" 'y', cast(round(p.lat * 1000000D) as bigint), 't', p.t_start))")


def segments_sql(mu: str) -> str:
    """Consecutive point pairs ``struct<a, b>`` of a micro-degree array."""
    return (f"zip_with(slice({mu}, 1, size({mu}) - 1), slice({mu}, 2, size({mu}) - 1),"
            f" (a, b) -> named_struct('a', a, 'b', b))")


def cells_met_by_segments_sql(grid: Grid, segs: str) -> str:
    """Distinct cells met by any closed segment of ``segs`` (struct<a, b>)."""
    cand = grid.candidates_sql("least(s.a.x, s.b.x)", "least(s.a.y, s.b.y)",
                               "greatest(s.a.x, s.b.x)", "greatest(s.a.y, s.b.y)")
    rx0, ry0, rx1, ry1 = grid.rect_sql("c")
    test = segment_meets_rect_sql("s.a.x", "s.a.y", "s.b.x", "s.b.y", rx0, ry0, rx1, ry1)
    return f"array_distinct(flatten(transform({segs}, s -> filter({cand}, c -> {test}))))"


def with_micro_points(df: DataFrame, pts: str = "pts", out: str = "_mu") -> DataFrame:
    """Add ``out``: the packed points in micro-degrees, projected once so
    later array expressions refer to it instead of repeating it."""
    return df.withColumn(out, F.expr(micro_points_sql(pts)))


def cells_met_by_polyline(grid: Grid, mu: str = "_mu") -> Column:
    """Distinct cells ``struct<cx, cy>`` a path meets; ``mu`` names the
    micro-degree points column (see :func:`with_micro_points`)."""
    return F.expr(cells_met_by_segments_sql(grid, segments_sql(mu)))


def geometry_segments_sql(geom: str) -> str:
    """Segments of a parsed geometry in micro-degrees: a point gives one
    zero-length segment, a line its consecutive pairs, a polygon its ring
    edges."""
    mu_ring = ("transform(r, v -> named_struct('x', cast(round(v.x * 1000000D) as bigint),"
               " 'y', cast(round(v.y * 1000000D) as bigint)))")
    rings = f"flatten(transform({geom}.parts, p -> transform(p, r -> {mu_ring})))"
    segs = ("flatten(transform(" + rings + ", q -> if(size(q) = 1, array(named_struct('a', q[0], 'b', q[0])),"
            " zip_with(slice(q, 1, size(q) - 1), slice(q, 2, size(q) - 1), (a, b) -> named_struct('a', a, 'b', b)))))")
    return segs


def cells_met_by_geometry(grid: Grid, geom: str = "geom") -> Column:
    """Distinct cells a parsed event geometry meets (closed).

    Points and lines meet a cell when a segment touches it; a polygon also
    meets the cells it contains, tested at the cell centre with the
    even-odd rule over its rings (on doubled coordinates so the centre is an
    integer).
    """
    segs = geometry_segments_sql(geom)
    by_edges = cells_met_by_segments_sql(grid, segs)
    cx = f"(2 * {grid.x0}L + {grid.w}L * (2 * c.cx + 1))"
    cy = f"(2 * {grid.y0}L + {grid.h}L * (2 * c.cy + 1))"
    # Cell centres sit on half micro-degrees; doubling keeps them integers.
    inside = _polygon_strictly_contains_sql(geom, cx, cy, factor=2)
    bx = ("aggregate(flatten(flatten({g}.parts)), named_struct('x0', 1e18D, 'y0', 1e18D, 'x1', -1e18D, 'y1', -1e18D),"
          " (m, v) -> named_struct('x0', least(m.x0, v.x * 1000000D), 'y0', least(m.y0, v.y * 1000000D),"
          " 'x1', greatest(m.x1, v.x * 1000000D), 'y1', greatest(m.y1, v.y * 1000000D)))").format(g=geom)
    cand = grid.candidates_sql("round(bb.x0)", "round(bb.y0)", "round(bb.x1)", "round(bb.y1)")
    interior = f"transform(array({bx}), bb -> filter({cand}, c -> {inside}))[0]"
    return F.expr(f"if({geom}.kind = 'polygon', array_distinct(concat({by_edges}, {interior})), {by_edges})")


def slot_range(t_start: Column, t_end: Column, origin: int, width: int, n: int) -> Column:
    """Indices of closed slots ``[origin + k w, origin + (k + 1) w]``,
    ``0 <= k < n``, that the closed interval ``[t_start, t_end]`` meets."""
    lo = F.greatest(F.lit(0), (F.ceil((t_start - origin) / F.lit(float(width))) - 1).cast("int"))
    hi = F.least(F.lit(n - 1), F.floor((t_end - origin) / F.lit(float(width))).cast("int"))
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))


def _polygon_strictly_contains_sql(geom: str, px: str, py: str, factor: int = 1) -> str:
    """Even-odd containment of a point in a parsed polygon (holes excluded),
    in micro-degrees times ``factor``; meant for points known to be off the
    boundary."""
    mu = (f"transform(r, v -> named_struct('x', {factor} * cast(round(v.x * 1000000D) as bigint),"
          f" 'y', {factor} * cast(round(v.y * 1000000D) as bigint)))")
    return (f"exists(transform({geom}.parts, p -> transform(p, r -> {mu})), pp -> "
            f"{ring_odd_sql('pp[0]', px, py)} AND NOT exists(slice(pp, 2, size(pp)), hh -> "
            f"{ring_odd_sql('hh', px, py, 'j', 'acc2')}))")


def geometry_meets_rect(geom: str, rx0: str, ry0: str, rx1: str, ry1: str) -> Column:
    """A parsed event geometry meets the closed rectangle (micro-degrees).

    A segment touching the rectangle decides for points and lines; a
    polygon also meets a rectangle lying wholly inside it, which is then
    tested at one corner (off its boundary, since no edge touches).
    """
    segs = geometry_segments_sql(geom)
    edge = (f"exists({segs}, s -> "
            f"{segment_meets_rect_sql('s.a.x', 's.a.y', 's.b.x', 's.b.y', rx0, ry0, rx1, ry1)})")
    inside = _polygon_strictly_contains_sql(geom, rx0, ry0)
    return F.expr(f"if({geom}.kind = 'polygon', {edge} OR {inside}, {edge})")
