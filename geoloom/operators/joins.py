"""Joins with query windows and other reference tables at any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Side of the smallest cells that boxes meet in, in degrees, and the number of
# doublings until one cell is wider than the globe.
SMALLEST_CELL_DEG = 0.005
MAX_LEVEL = 17


def join_reference(big: DataFrame, small: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Equi-join of a large table with a reference table.

    Spark broadcasts the reference table if it expects it to be small, and
    else shuffles both sides and splits skewed keys.  It does not foresee how
    many rows an ``explode`` makes, so a table that grows with the data and is
    exploded needs a join hint instead.
    """
    return big.join(small, on, how)


def _rounded(coordinate: str) -> Column:
    """Conditions may round to microdegrees, so cells do so too."""
    return F.round(F.col(coordinate), 6)


def _level(box: Sequence[str]) -> Column:
    """The level whose cells are the smallest that are as wide as the box."""
    x0, y0, x1, y1 = map(_rounded, box)
    side = F.greatest(x1 - x0, y1 - y0, F.lit(SMALLEST_CELL_DEG)) / SMALLEST_CELL_DEG
    return F.least(F.ceil(F.log2(side)).cast("int"), F.lit(MAX_LEVEL))


def _with_cells(rows: DataFrame, box: Sequence[str], levels: Column, own: str) -> DataFrame:
    """``rows`` once per level and cell that their box touches; a box touches
    at most two cells in each direction."""
    size = SMALLEST_CELL_DEG * F.pow(F.lit(2.0), F.col("_at"))
    span = lambda low, high: F.explode(F.sequence(F.floor(_rounded(low) / size), F.floor(_rounded(high) / size)))
    rows = rows.withColumn(own, _level(box)).withColumn("_at", F.explode(levels))
    return rows.withColumn("_cx", span(box[0], box[2])).withColumn("_cy", span(box[1], box[3]))


def join_boxes(rows: DataFrame, windows: DataFrame, row_box: Sequence[str], window_box: Sequence[str],
               condition: Column) -> DataFrame:
    """Pairs of rows and windows whose boxes meet and that fit ``condition``.

    A box names its columns ``(xmin, ymin, xmax, ymax)`` in degrees.  Boxes of
    all sizes meet through equal cell keys: each lies in cells of about its own
    size, and a pair is found once, at the level of the larger of the two, in
    the cell that holds the lower left corner of what they share.
    """
    # At most one number per level, whatever the number of windows.
    used = [r[0] for r in windows.select(_level(window_box)).distinct().collect() if r[0] is not None]
    own = _level(row_box)
    coarser = F.filter(F.array(*map(F.lit, sorted(used))).cast("array<int>"), lambda x: x > own)
    left = _with_cells(rows, row_box, F.concat(F.array(own), coarser), "_row_level")
    right = _with_cells(windows, window_box, F.sequence(_level(window_box), F.lit(MAX_LEVEL)), "_window_level")
    size = SMALLEST_CELL_DEG * F.pow(F.lit(2.0), F.col("_at"))
    corner = lambda i: F.floor(F.greatest(_rounded(row_box[i]), _rounded(window_box[i])) / size)
    pairs = left.join(right, ["_at", "_cx", "_cy"]).filter(
        condition & (F.col("_at") == F.greatest("_row_level", "_window_level"))
        & (F.col("_cx") == corner(0)) & (F.col("_cy") == corner(1)))
    return pairs.drop("_at", "_cx", "_cy", "_row_level", "_window_level")
