"""Exact planar predicates as Spark SQL expressions on scaled integers.

Coordinates are scaled to integers first (micro-degrees for grid cells and
query rectangles, 1e-7 degrees for polygons), so orientation tests are exact
long arithmetic and boundary hits agree with any exact implementation.  The
builders return SQL text so they can be used inside higher-order functions
(``exists``, ``filter``, ``aggregate``) over packed vertex arrays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale of polygon coordinates: 1e-7 degree holds 7-decimal input exactly.
POLY_SCALE = 10_000_000


def scaled(c, scale: int = POLY_SCALE) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c * F.lit(float(scale))).cast("long")


def scaled_parts_sql(parts: str, scale: int = POLY_SCALE) -> str:
    """Polygon parts with vertices scaled to longs."""
    return (f"transform({parts}, p -> transform(p, r -> transform(r, v -> named_struct("
            f"'x', cast(round(v.x * {float(scale)}) as bigint), 'y', cast(round(v.y * {float(scale)}) as bigint)))))")


def cross_sql(ax: str, ay: str, bx: str, by: str, px: str, py: str) -> str:
    """Orientation of p against the directed line a->b (twice the signed area)."""
    return f"(({bx} - {ax}) * ({py} - {ay}) - ({by} - {ay}) * ({px} - {ax}))"


def on_segment_sql(ax, ay, bx, by, px, py) -> str:
    """p lies on the closed segment a-b."""
    return (f"({cross_sql(ax, ay, bx, by, px, py)} = 0 AND {px} BETWEEN least({ax}, {bx}) AND greatest({ax}, {bx})"
            f" AND {py} BETWEEN least({ay}, {by}) AND greatest({ay}, {by}))")


def ring_on_edge_sql(r: str, px: str, py: str, i: str = "i") -> str:
    """p lies on an edge of ring ``r`` (a closed vertex array)."""
    a = (f"{r}[{i}].x", f"{r}[{i}].y")
    b = (f"{r}[{i} + 1].x", f"{r}[{i} + 1].y")
    return f"exists(sequence(0, size({r}) - 2), {i} -> {on_segment_sql(*a, *b, px, py)})"


def ring_odd_sql(r: str, px: str, py: str, i: str = "i", acc: str = "acc") -> str:
    """Even-odd rule: a ray from p towards +x crosses ring ``r`` an odd
    number of times (half-open in y, so vertices are counted once)."""
    ax, ay, bx, by = f"{r}[{i}].x", f"{r}[{i}].y", f"{r}[{i} + 1].x", f"{r}[{i} + 1].y"
    cr = cross_sql(ax, ay, bx, by, px, py)
    hit = f"(({ay} > {py}) != ({by} > {py}) AND if({by} > {ay}, {cr} > 0, {cr} < 0))"
    return f"(aggregate(sequence(0, size({r}) - 2), 0, ({acc}, {i}) -> {acc} + if({hit}, 1, 0)) % 2 = 1)"


def point_in_parts_sql(parts: str, px: str, py: str) -> str:
    """p is in a (multi)polygon: inside or on an outer ring and not strictly
    inside a hole (a point on a hole's edge counts as in)."""
    outer = f"({ring_on_edge_sql('p[0]', px, py)} OR {ring_odd_sql('p[0]', px, py)})"
    in_hole = (f"exists(slice(p, 2, size(p)), h -> {ring_odd_sql('h', px, py, 'j', 'acc2')}"
               f" AND NOT {ring_on_edge_sql('h', px, py, 'j')})")
    return f"exists({parts}, p -> {outer} AND NOT {in_hole})"


def on_boundary_sql(parts: str, px: str, py: str) -> str:
    """p lies on the edge of any ring of any part."""
    return f"exists({parts}, p -> exists(p, rr -> {ring_on_edge_sql('rr', px, py, 'k')}))"


def segments_cross_sql(a, b, c, d) -> str:
    """Closed segments a-b and c-d share at least one point.

    Each argument is an ``(x, y)`` pair of SQL expressions.
    """
    d1 = cross_sql(*c, *d, *a)
    d2 = cross_sql(*c, *d, *b)
    d3 = cross_sql(*a, *b, *c)
    d4 = cross_sql(*a, *b, *d)
    proper = (f"((({d1} > 0 AND {d2} < 0) OR ({d1} < 0 AND {d2} > 0)) AND"
              f" (({d3} > 0 AND {d4} < 0) OR ({d3} < 0 AND {d4} > 0)))")
    touch = " OR ".join([
        on_segment_sql(*c, *d, *a), on_segment_sql(*c, *d, *b),
        on_segment_sql(*a, *b, *c), on_segment_sql(*a, *b, *d),
    ])
    return f"({proper} OR {touch})"


def segment_meets_rect_sql(x1, y1, x2, y2, rx0, ry0, rx1, ry1) -> str:
    """Closed segment (x1, y1)-(x2, y2) meets the closed rectangle.

    Bounding boxes must overlap and the segment's line must not leave all
    four corners strictly on one side (separating axis test); a zero-length
    segment reduces to point-in-rectangle.
    """
    box = (f"least({x1}, {x2}) <= {rx1} AND greatest({x1}, {x2}) >= {rx0} AND "
           f"least({y1}, {y2}) <= {ry1} AND greatest({y1}, {y2}) >= {ry0}")
    s = [cross_sql(x1, y1, x2, y2, cx, cy) for cx, cy in ((rx0, ry0), (rx1, ry0), (rx0, ry1), (rx1, ry1))]
    apart = (f"(({s[0]} > 0 AND {s[1]} > 0 AND {s[2]} > 0 AND {s[3]} > 0) OR "
             f"({s[0]} < 0 AND {s[1]} < 0 AND {s[2]} < 0 AND {s[3]} < 0))")
    return f"({box} AND NOT {apart})"
