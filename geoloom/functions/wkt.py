"""WKT text -> geometry columns, geometry repair and WKT export.

A geometry column is ``struct<kind string, parts array<array<array<struct<x
double, y double>>>>>``: parts (polygons of a multipolygon) -> rings ->
vertices.  A point is one part with one ring of one vertex, a line string
one part with one ring.  Parsing uses Spark's regular-expression and array
functions, so it runs JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A WKT number and the building blocks of the accepted grammar.  Lists repeat
# with `*+`, which never goes back: `*` would use stack space for each vertex.
NUM = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
PT = rf"\s*{NUM}\s+{NUM}\s*"
LIST = rf"\(\s*{PT}(?:,{PT})*+\)"
RINGS = rf"\(\s*{LIST}(?:\s*,\s*{LIST})*+\s*\)"
GRAMMAR = {
    "POINT": rf"^POINT\s*\({PT}\)$",
    "LINESTRING": rf"^LINESTRING\s*{LIST}$",
    "POLYGON": rf"^POLYGON\s*{RINGS}$",
    "MULTIPOLYGON": rf"^MULTIPOLYGON\s*\(\s*{RINGS}(?:\s*,\s*{RINGS})*+\s*\)$",
}
ALL_KINDS = ("POINT", "LINESTRING", "POLYGON", "MULTIPOLYGON")


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def normalized(text: Column) -> Column:
    """Upper-cased WKT with outer blanks removed (keywords ignore case)."""
    return F.upper(F.trim(text))


def wkt_kind(s: Column, kinds=ALL_KINDS) -> Column:
    """Lower-case kind when normalised text ``s`` is well-formed, non-empty
    WKT of one of ``kinds``, else null."""
    e = F.lit(None).cast("string")
    for k in reversed(kinds):
        e = F.when(s.rlike(GRAMMAR[k]), F.lit(k.lower())).otherwise(e)
    return e


_VERTEX = ("v -> named_struct('x', cast(split(trim(v), '\\\\s+')[0] as double),"
           " 'y', cast(split(trim(v), '\\\\s+')[1] as double))")
_RING = f"r -> transform(split(r, ','), {_VERTEX})"
_RING_RE = _sql_str(r"\(([^()]*)\)")
_PART_RE = _sql_str(r"(\(\s*\([^()]*\)(?:\s*,\s*\([^()]*\))*+\s*\))")


def with_geometry(df: DataFrame, text_col: str, out: str = "geom", kinds=ALL_KINDS) -> DataFrame:
    """Add ``out``, the parsed geometry of ``text_col``.

    Null when the text is not well-formed WKT of one of ``kinds``:
    ``POINT EMPTY``, truncated text or a comma between coordinates.
    """
    tmp = df.withColumn("_wkt", normalized(F.col(text_col)))
    kind = wkt_kind(F.col("_wkt"), kinds)
    polygon_parts = F.expr(
        f"transform(regexp_extract_all(_wkt, {_PART_RE}, 1),"
        f" p -> transform(regexp_extract_all(p, {_RING_RE}, 1), {_RING}))")
    simple_parts = F.expr(f"array(transform(regexp_extract_all(_wkt, {_RING_RE}, 1), {_RING}))")
    parts = F.when(kind.isin("polygon", "multipolygon"), polygon_parts).otherwise(simple_parts)
    geom = F.when(kind.isNotNull(), F.struct(kind.alias("kind"), parts.alias("parts")))
    return tmp.withColumn(out, geom).drop("_wkt")


def vertices(geom: Column) -> Column:
    """All vertices of a geometry as one array."""
    return F.flatten(F.flatten(geom.getField("parts")))


def bounds(geom: Column) -> Column:
    """``struct<xmin, ymin, xmax, ymax>`` over all vertices."""
    vs = vertices(geom)
    xs = F.transform(vs, lambda v: v.getField("x"))
    ys = F.transform(vs, lambda v: v.getField("y"))
    return F.struct(F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
                    F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax"))


def _repaired_ring(r: str) -> str:
    dedup = f"filter({r}, (v, i) -> i = 0 OR v.x != {r}[i - 1].x OR v.y != {r}[i - 1].y)"
    close = ("if(size(d) > 0 AND (d[0].x != d[size(d) - 1].x OR d[0].y != d[size(d) - 1].y),"
             " concat(d, array(d[0])), d)")
    return f"transform(array({dedup}), d -> {close})[0]"


def repaired_parts_sql(geom: str) -> str:
    """SQL for repaired polygon parts.

    Consecutive repeated vertices are dropped and each ring is closed; rings
    with under four positions are dropped, and a part whose outer ring is
    dropped is dropped whole.
    """
    rings = f"transform({geom}.parts, p -> transform(p, r -> {_repaired_ring('r')}))"
    return (f"filter(transform({rings}, p -> if(size(p) > 0 AND size(p[0]) >= 4,"
            f" filter(p, r -> size(r) >= 4), NULL)), p -> p IS NOT NULL)")


def polygon_wkt_sql(parts: str, fmt: str = "cast({} as string)") -> str:
    """SQL for the WKT text of polygon parts (POLYGON or MULTIPOLYGON)."""
    num = fmt.format
    ring = f"r -> concat('(', array_join(transform(r, v -> concat({num('v.x')}, ' ', {num('v.y')})), ', '), ')')"
    poly = f"p -> concat('(', array_join(transform(p, {ring}), ', '), ')')"
    return (f"if(size({parts}) = 1, concat('POLYGON ', transform({parts}, {poly})[0]),"
            f" concat('MULTIPOLYGON (', array_join(transform({parts}, {poly}), ', '), ')'))")


def point_wkt(lon: Column, lat: Column) -> Column:
    """``POINT (lon lat)``; Spark's shortest round-trip double text, so
    parsing gives back exactly the input doubles."""
    return F.concat(F.lit("POINT ("), lon.cast("string"), F.lit(" "), lat.cast("string"), F.lit(")"))
