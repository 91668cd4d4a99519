"""Density clusters (DBSCAN) as a graph of small cells.

The cells are so small that two points of one cell are always neighbours.  A
cell with ``min_points`` points or more thus has core points only, and all core
points of a cell are in one cluster.  So cells are linked instead of points,
and a spot with very many points costs no more than they are:

1. The few points of sparse cells count their neighbours one by one.
2. Two cells are linked if they have core points within ``eps_m``.  Core points
   of sparse cells find theirs one by one.  For two full cells, the outermost
   points and the boxes around all points decide most cases.  Where they do not
   and no other cells connect the two, the boxes are cut in four, until all are
   decided.
3. Clusters are the connected components of the cells.
4. Border points join the neighbouring cluster with the lowest label.

Neighbours meet in blocks of many cells, so that few points are copied.  A
block has few points in sparse cells, however many it has in all.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoloom.functions.geo import COS_CITY_LAT, METRES_PER_DEGREE
from geoloom.operators.components import components
from geoloom.session import cut_lineage

# A cell's number is ``COLUMN`` times its column plus its row.
COLUMN = 1 << 32
# Cells along the side of a block.
BLOCK = 8
# The outermost core points of a cell: lowest and highest ``x``, then ``y``.
ENDS = ("left", "right", "bottom", "top")


def in_blocks(rows: DataFrame, side: float, margin: float, box: tuple[str, str, str, str]) -> DataFrame:
    """``rows`` once for each block within ``margin`` of their ``box``."""
    # Rounding must not part neighbours.
    block, reach = BLOCK * side, margin * (1 + 1e-6)
    span = lambda low, high: F.explode(F.sequence(F.floor((F.col(low) - reach) / block), F.floor((F.col(high) + reach) / block)))
    return rows.withColumn("bx", span(box[0], box[2])).withColumn("by", span(box[1], box[3]))


def _distance(x0: str, y0: str, x1: str, y1: str) -> Column:
    return F.sqrt(F.pow(F.col(x0) - F.col(x1), 2) + F.pow(F.col(y0) - F.col(y1), 2))


def _near(some: DataFrame, points: DataFrame, side: float, eps_m: float) -> DataFrame:
    """Pairs of ``some`` points of sparse cells (``id``, ``cell``) and all
    ``points`` in ``eps_m`` (``at`` for their cell).  All pairs of a point are
    in one block (``bx``, ``by``)."""
    other = points.select(F.col("x").alias("ox"), F.col("y").alias("oy"), F.col("cell").alias("at"), *[c for c in points.columns if c == "label"])
    own = in_blocks(some.select("id", "x", "y", "cell"), side, 0.0, ("x", "y", "x", "y"))
    return in_blocks(other, side, eps_m, ("ox", "oy", "ox", "oy")).join(own, ["bx", "by"]).filter(_distance("x", "y", "ox", "oy") <= eps_m)


def _boxes(core: DataFrame, side: float, level: int) -> DataFrame:
    """The outermost core points of each part of a cell, which is cut ``level``
    times in both directions; ``up_x`` and ``up_y`` name the part of the level
    before."""
    part = lambda c: F.floor(F.col(c) / (side / 2**level))
    by_x, by_y = F.struct("x", "y"), F.struct("y", "x")
    return core.groupBy("cell", part("x").alias("px"), part("y").alias("py")).agg(
        F.min(by_x).alias("left"), F.max(by_x).alias("right"), F.min(by_y).alias("bottom"), F.max(by_y).alias("top")).withColumns(
        {"up_x": F.floor(F.col("px") / 2), "up_y": F.floor(F.col("py") / 2)})


def _apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs of cells that are in different components."""
    for s in "ab":
        root = roots.select(F.col("node").alias(f"{s}_cell"), F.col("root").alias(f"{s}_root"))
        pairs = pairs.join(root, f"{s}_cell", "left").withColumn(f"{s}_root", F.coalesce(f"{s}_root", f"{s}_cell"))
    return pairs.filter(F.col("a_root") != F.col("b_root")).drop("a_root", "b_root")


def joined_cells(core: DataFrame, links: DataFrame, side: float, eps_m: float) -> DataFrame:
    """``node``, ``root``: the components of cells that are linked by ``links``
    (``a``, ``b``) or by ``core`` points within ``eps_m``."""
    named = lambda boxes, s: boxes.select(*[F.col(c).alias(f"{s}_{c}") for c in boxes.columns])
    gap = lambda c, low, high: F.greatest(F.lit(0.0), F.col(f"b_{low}.{c}") - F.col(f"a_{high}.{c}"), F.col(f"a_{low}.{c}") - F.col(f"b_{high}.{c}"))
    may_link = F.sqrt(F.pow(gap("x", "left", "right"), 2) + F.pow(gap("y", "bottom", "top"), 2)) <= eps_m
    linked = reduce(or_, [_distance(f"a_{i}.x", f"a_{i}.y", f"b_{j}.x", f"b_{j}.y") <= eps_m for i, j in product(ENDS, ENDS)])
    places = ["cell", "px", "py"]

    def decided(open_pairs: DataFrame) -> DataFrame:
        return cut_lineage(open_pairs.filter(may_link).select(*[f"{s}_{c}" for s in "ab" for c in places], linked.alias("linked")))

    boxes = _boxes(core, side, 0)
    corner = boxes.withColumns({"x": F.col("left.x"), "y": F.col("bottom.y")})
    meet = lambda margin: in_blocks(corner, side, margin, ("x", "y", "x", "y")).drop("x", "y")
    # Corners are at most a cell's side further apart than the boxes.
    a, b = (named(meet(m), s).withColumnsRenamed({f"{s}_bx": "bx", f"{s}_by": "by"}) for m, s in ((0.0, "a"), (eps_m + side, "b")))
    pairs = decided(a.join(b, ["bx", "by"]).filter(F.col("a_cell") < F.col("b_cell")))
    link = lambda pairs: pairs.filter("linked").select(F.col("a_cell").alias("a"), F.col("b_cell").alias("b")).distinct()
    roots = components(links.unionByName(link(pairs)))
    pairs = cut_lineage(_apart(pairs, roots))
    if pairs.isEmpty():
        return roots
    ends = pairs.select(F.explode(F.array("a_cell", "b_cell")).alias("cell")).distinct()
    core = cut_lineage(core.join(ends, "cell", "left_semi"))
    links = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
    level = 0
    while not pairs.isEmpty():
        level += 1
        boxes = _boxes(core, side, level)
        pairs = pairs.select(*[F.col(f"{s}_{c}").alias(f"{s}_{to}") for s in "ab" for c, to in (("cell", "cell"), ("px", "up_x"), ("py", "up_y"))])
        pairs = decided(pairs.join(named(boxes, "a"), ["a_cell", "a_up_x", "a_up_y"]).join(named(boxes, "b"), ["b_cell", "b_up_x", "b_up_y"]))
        found = link(pairs)
        links = links.unionByName(found)
        pairs = pairs.join(found.select(F.col("a").alias("a_cell"), F.col("b").alias("b_cell")), ["a_cell", "b_cell"], "left_anti")
    return components(links)


def dbscan(points: DataFrame, eps_m: float, min_points: int, keep: int | None = None,
           id_col: str = "hit_id") -> DataFrame:
    """DBSCAN members ``(hit_id, cluster, is_core)``.

    A core point has at least ``min_points`` points within ``eps_m`` metres on
    the city plane, itself included.  A cluster's label is its lowest core id;
    border points take the lowest neighbouring label; noise gives no rows.
    With ``keep``, only the ``keep`` largest clusters are returned (ties to the
    lower label).
    """
    # A trifle less than the side whose diagonal is eps_m, so that rounding cannot part neighbours.
    side = eps_m / 2**0.5 * (1 - 1e-9)
    cell: Column = F.floor(F.col("x") / side) * COLUMN + F.floor(F.col("y") / side)
    p = points.select(F.col(id_col).alias("id"), (F.col("lon") * (METRES_PER_DEGREE * COS_CITY_LAT)).alias("x"),
                      (F.col("lat") * METRES_PER_DEGREE).alias("y")).withColumn("cell", cell)
    p = cut_lineage(p)
    full = p.groupBy("cell").count().filter(F.col("count") >= min_points).select("cell")
    p = cut_lineage(p.join(full.withColumn("full", F.lit(True)), "cell", "left"))
    sparse, dense = p.filter("full IS NULL").drop("full"), p.filter("full").drop("full")
    counted = _near(sparse, p, side, eps_m).groupBy("bx", "by", "id").count().filter(F.col("count") >= min_points).select("id")
    sparse = cut_lineage(sparse.join(counted.withColumn("is_core", F.lit(True)), "id", "left"))
    single = sparse.filter("is_core").select(dense.columns)
    core = dense.unionByName(single)
    links = _near(single, core, side, eps_m).filter(F.col("cell") != F.col("at")).select(
        F.least("cell", "at").alias("a"), F.greatest("cell", "at").alias("b")).distinct()
    roots = joined_cells(dense, links, side, eps_m)
    core = core.join(roots.withColumnRenamed("node", "cell"), "cell", "left").withColumn("root", F.coalesce("root", "cell"))
    core = core.join(core.groupBy("root").agg(F.min("id").alias("label")), "root").select("id", "x", "y", "cell", "label")
    core = cut_lineage(core)
    border = _near(sparse.filter("is_core IS NULL"), core, side, eps_m).groupBy("bx", "by", "id").agg(F.min("label").alias("label"))
    members = core.select("id", "label", F.lit(True).alias("is_core")).unionByName(border.select("id", "label", F.lit(False).alias("is_core")))
    if keep is not None:
        sizes = members.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
        top = sizes.orderBy(F.desc("size"), F.asc("label")).limit(keep).select("label")
        members = members.join(F.broadcast(top), "label", "left_semi")
    return members.select(F.col("id").alias(id_col), F.col("label").alias("cluster"), "is_core")
