"""Traffic speeds per grid cell and time slot, in three readings.

* ``intersect``: trips whose path touches the cell and whose span overlaps
  the slot, at the speed of the whole trip;
* ``contain``: those that lie wholly in the cell and the slot;
* ``trim``: what each trip does inside both, at the speed of that part.

Cells and slots are found by arithmetic in the trip's own row.  A grid of one
cell gives speeds per slot, and a single slot gives speeds per cell.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoloom.functions.geo import haversine_m, micro
from geoloom.operators.grid import Grid, cells_met_by_polyline, segments_sql, slot_range, with_micro_points
from geoloom.operators.trajectory import path_length_sql

KEYS = ["cx", "cy", "slot"]
# Shares of a step below this are rounding errors: a corner that a step cuts
# is larger in whole micro-degrees.
LEAST_SHARE = 1e-12


@dataclass(frozen=True)
class Slots:
    """``n`` closed time slots of ``width`` seconds from ``origin``."""

    origin: int
    width: int
    n: int

    def met(self, start: Column, end: Column) -> Column:
        return slot_range(start, end, self.origin, self.width, self.n)

    def start(self, slot: str = "slot") -> Column:
        return F.col(slot).cast("long") * self.width + self.origin


def _whole_trips(trips: DataFrame, grid: Grid, slots: Slots) -> DataFrame:
    """Counts and speeds of touching and of enclosed trips."""
    last = F.col("_mu")[F.size("_mu") - 1]
    all_of = lambda field: F.transform("_mu", lambda p: p[field])
    t = with_micro_points(trips).withColumns({
        "t0": F.col("_mu")[0]["t"], "t1": last["t"], "length_m": F.expr(path_length_sql()),
        "x0": F.array_min(all_of("x")), "x1": F.array_max(all_of("x")),
        "y0": F.array_min(all_of("y")), "y1": F.array_max(all_of("y"))})
    speed = F.try_divide(F.col("length_m"), F.col("t1") - F.col("t0"))
    box = ["t0", "t1", "x0", "x1", "y0", "y1"]
    rows = t.select(speed.alias("speed"), *box, slots.met(F.col("t0"), F.col("t1")).alias("slots"),
                    F.explode(cells_met_by_polyline(grid)).alias("c"))
    rows = rows.select("speed", *box, "c.cx", "c.cy", F.explode("slots").alias("slot"))
    west, south = F.col("cx") * grid.w + grid.x0, F.col("cy") * grid.h + grid.y0
    enclosed = (
        (F.col("x0") >= west) & (F.col("x1") <= west + grid.w) & (F.col("y0") >= south) & (F.col("y1") <= south + grid.h)
        & (F.col("t0") >= slots.start()) & (F.col("t1") <= slots.start() + slots.width))
    return rows.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_intersect"), F.avg("speed").alias("speed_intersect"),
        F.count_if(enclosed).alias("n_contain"), F.avg(F.when(enclosed, F.col("speed"))).alias("speed_contain"))


def _shares(at: Column, step: Column, low: Column, high: Column) -> tuple[Column, Column]:
    """The shares of a step after which it enters and leaves a closed range."""
    to_low, to_high = ((edge - at) / F.nullif(step, F.lit(0)) for edge in (low, high))
    stays = F.when(at.between(low, high), 0.0).otherwise(2.0)
    return F.coalesce(F.least(to_low, to_high), stays), F.coalesce(F.greatest(to_low, to_high), F.lit(1.0))


def _parts(trips: DataFrame, trip: list[str], grid: Grid, slots: Slots) -> DataFrame:
    """Counts and speeds of the parts of trips inside each cell and slot."""
    steps = trips.select(*trip, F.inline(F.expr(segments_sql("pts")))).select(
        *trip, "a", "b", micro("a.lon").alias("ax"), micro("a.lat").alias("ay"), F.col("a.t_start").alias("at"),
        micro("b.lon").alias("bx"), micro("b.lat").alias("by"), F.col("b.t_start").alias("bt"))
    near = grid.candidates_sql("least(ax, bx)", "least(ay, by)", "greatest(ax, bx)", "greatest(ay, by)")
    rows = steps.select("*", F.inline(F.expr(near))).withColumn("slot", F.explode(slots.met(F.col("at"), F.col("bt"))))
    west, south = F.col("cx") * grid.w + grid.x0, F.col("cy") * grid.h + grid.y0
    x_in, x_out = _shares(F.col("ax"), F.col("bx") - F.col("ax"), west, west + grid.w)
    y_in, y_out = _shares(F.col("ay"), F.col("by") - F.col("ay"), south, south + grid.h)
    t_in, t_out = _shares(F.col("at"), F.col("bt") - F.col("at"), slots.start(), slots.start() + slots.width)
    rows = rows.withColumns({"u0": F.greatest(F.lit(0.0), x_in, y_in, t_in), "u1": F.least(F.lit(1.0), x_out, y_out, t_out)})
    rows = rows.filter(F.col("u1") - F.col("u0") > LEAST_SHARE)
    place = lambda u, field: F.col(f"a.{field}") + F.col(u) * (F.col(f"b.{field}") - F.col(f"a.{field}"))
    length = haversine_m(place("u0", "lon"), place("u0", "lat"), place("u1", "lon"), place("u1", "lat"))
    seconds = (F.col("u1") - F.col("u0")) * (F.col("bt") - F.col("at"))
    parts = rows.groupBy(*trip, *KEYS).agg(F.sum(length).alias("length_m"), F.sum(seconds).alias("seconds"))
    return parts.filter("seconds > 0").groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_trim"), F.avg(F.col("length_m") / F.col("seconds")).alias("speed_trim"))


def traffic_speeds(trips: DataFrame, trip: list[str], raster: DataFrame, grid: Grid, slots: Slots) -> DataFrame:
    """Trip counts and mean speeds (m/s) for each row of ``raster``.

    ``trips`` holds packed trips that the columns ``trip`` tell apart;
    ``raster`` lists the wanted cells and slots as ``cx, cy, slot``.  Counts
    are zero and speeds null where there is no traffic.
    """
    found = raster.join(_whole_trips(trips, grid, slots), KEYS, "left").join(_parts(trips, trip, grid, slots), KEYS, "left")
    n = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return found.select(*KEYS, n("n_intersect"), "speed_intersect", n("n_contain"), "speed_contain", n("n_trim"), "speed_trim")
