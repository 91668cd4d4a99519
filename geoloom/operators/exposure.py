"""What moving points were exposed to, by readings of nearby stations.

Each point takes the nearest reading of each kind that is recent enough,
however far its station is.  Points and readings meet by equal keys of kind,
time slot and block.  Readings are copied to the blocks that they lie in or
near, where near starts at the width of about one station's surroundings and
gets four times wider for the points that have found no certain answer yet.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.functions.geo import haversine_m
from geoloom.operators.nearest import gap_around
from geoloom.session import stored

# Side of the smallest cells, in degrees.
SMALLEST_CELL_DEG = 1e-4
# Cells along the side of a block.
BLOCK = 4


def _grid(points: DataFrame, readings: DataFrame) -> tuple[float, float]:
    """The side of a cell that holds about one station, and of one that holds
    everything, in degrees."""
    places = readings.select("lon", "lat", F.lit(True).alias("station")).unionByName(
        points.select("lon", "lat", F.lit(False).alias("station")))
    span = lambda c, rows: F.max(F.when(rows, F.col(c))) - F.min(F.when(rows, F.col(c)))
    station = F.col("station")
    row = places.agg(
        F.approx_count_distinct(F.when(station, F.struct("lon", "lat"))).alias("n"),
        (span("lon", station) * span("lat", station)).alias("area"),
        F.greatest(span("lon", F.lit(True)), span("lat", F.lit(True))).alias("side")).first()
    side = max(row.side or 0.0, SMALLEST_CELL_DEG)
    return max(math.sqrt((row.area or 0.0) / max(row.n, 1)), SMALLEST_CELL_DEG), side


def in_blocks(readings: DataFrame, cell: float) -> DataFrame:
    """``readings`` (``_x``, ``_y``) once for each block ``_gx``, ``_gy`` that
    is at most a ``cell`` away from them; most lie in one or two."""
    # A trifle more, so that rounding hides nothing that is just a cell away.
    reach, block = cell * 1.001, cell * BLOCK
    span = lambda c: F.explode(F.sequence(F.floor((F.col(c) - reach) / block), F.floor((F.col(c) + reach) / block)))
    return readings.withColumn("_gx", span("_x")).withColumn("_gy", span("_y"))


def nearest_recent(points: DataFrame, readings: DataFrame, max_age_s: int) -> DataFrame:
    """``points`` (``lon, lat, t, kind`` and others that tell them apart) with
    the ``value`` of the nearest of the ``readings`` (``kind, lon, lat, t,
    value``) of their kind that is under ``max_age_s`` old; null without one.

    Of equally near readings the latest counts, then the highest.
    """
    columns = points.columns
    slot = lambda t: F.floor(t / max_age_s)
    # A reading stays valid into the slot after its own.
    of = readings.select("kind", F.col("lon").alias("_x"), F.col("lat").alias("_y"), F.col("t").alias("_t"),
                         F.col("value").alias("_value"), F.explode(F.array(slot(F.col("t")), slot(F.col("t")) + 1)).alias("_slot"))
    cell, side = _grid(points, readings)
    open_points, found = points, []
    meet = ["kind", "_slot", "_gx", "_gy"]
    while True:
        at, block = in_blocks(of, cell), cell * BLOCK
        here = open_points.withColumns({
            "_slot": slot(F.col("t")), "_gx": F.floor(F.col("lon") / block), "_gy": F.floor(F.col("lat") / block)})
        # With cells this wide, every block gets all that matters to its points.
        last = cell >= side
        age, dist = F.col("t") - F.col("_t"), haversine_m("lon", "lat", "_x", "_y")
        fits = (age >= 0) & (age < max_age_s)
        if not last:
            # Beyond the gap, a reading of another block may be nearer.
            fits = fits & (dist < gap_around(cell))
        same = reduce(and_, [F.col(c) == F.col(f"_at{c}") for c in meet])
        near = F.when(F.col("_t").isNotNull(), F.struct(dist.alias("dist_m"), age.alias("age"), (-F.col("_value")).alias("minus")))
        # Left join: points that meet no reading stay, with a null.  Grouped
        # with the keys of the join, they stay where they met.
        met = here.join(at.withColumnsRenamed({c: f"_at{c}" for c in meet}), same & fits, "left")
        best = met.groupBy(*meet, *[c for c in columns if c not in meet]).agg(F.min(near).alias("_best")).select(*columns, "_best")
        best = stored(best.withColumn("_sure", F.lit(True) if last else F.col("_best").isNotNull()))
        found.append(best.filter("_sure").select(*columns, (-F.col("_best.minus")).alias("value")))
        open_points = best.filter(~F.col("_sure")).select(*columns)
        if last or open_points.isEmpty():
            break
        cell *= 4
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out
