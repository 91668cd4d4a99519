"""Per-trajectory analytics on packed trajectories.

Input rows hold one trajectory each: keys plus ``pts``, an array of
``struct<lon, lat, t_start, t_end, v>`` in path order.  Everything here is a
higher-order array expression evaluated inside the row, so none of it
shuffles; results are exploded to one row per feature at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import asin, sin, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.functions.geo import COS_CITY_LAT, EARTH_RADIUS_M, METRES_PER_DEGREE, haversine_sql

KEYS = ["entity_id", "trip_start"]
KX = METRES_PER_DEGREE * COS_CITY_LAT
KY = METRES_PER_DEGREE


def _hav(a: str, b: str) -> str:
    return haversine_sql(f"{a}.lon", f"{a}.lat", f"{b}.lon", f"{b}.lat")


def path_length_sql(pts: str = "pts") -> str:
    """Sum of haversine distances between consecutive points, in order."""
    steps = f"zip_with(slice({pts}, 1, size({pts}) - 1), slice({pts}, 2, size({pts}) - 1), (a, b) -> {_hav('a', 'b')})"
    return f"aggregate({steps}, 0D, (s, x) -> s + x)"


def with_speeds(packed: DataFrame, pts: str = "pts") -> DataFrame:
    """Add ``length_m``, ``duration_s`` (last t_end - first t_start),
    ``avg_speed`` (path length over duration) and ``od_speed`` (end-to-end
    distance over duration); zero duration gives null speeds."""
    last = f"{pts}[size({pts}) - 1]"
    first = f"{pts}[0]"
    out = packed.withColumns({
        "length_m": F.expr(path_length_sql(pts)),
        "duration_s": F.expr(f"{last}.t_end - {first}.t_start"),
        "_od": F.expr(_hav(first, last)),
    })
    dur = F.col("duration_s")
    return out.withColumns({
        "avg_speed": F.when(dur != 0, F.col("length_m") / dur),
        "od_speed": F.when(dur != 0, F.col("_od") / dur),
    }).drop("_od")


def interval_speeds(packed: DataFrame, keys=KEYS) -> DataFrame:
    """One row per point with a predecessor: distance, time step and speed
    (null for a zero step; a negative step gives a negative speed)."""
    steps = F.expr(
        "transform(sequence(1, size(pts) - 1), i -> named_struct('seq', i, "
        f"'dist_m', {_hav('pts[i - 1]', 'pts[i]')}, 'dt_s', pts[i].t_start - pts[i - 1].t_start))")
    out = packed.select(*keys, F.inline(steps))
    return out.select(*keys, F.col("seq").cast("int"), "dist_m", F.col("dt_s").cast("long"),
                      F.when(F.col("dt_s") != 0, F.col("dist_m") / F.col("dt_s")).alias("speed"))


def od_points(packed: DataFrame, keys=KEYS) -> DataFrame:
    """First and last point with the origin's t_start and the destination's t_end."""
    return packed.select(
        *keys,
        F.expr("pts[0].lon").alias("o_lon"), F.expr("pts[0].lat").alias("o_lat"), F.expr("pts[0].t_start").alias("o_t"),
        F.expr("pts[size(pts) - 1].lon").alias("d_lon"), F.expr("pts[size(pts) - 1].lat").alias("d_lat"),
        F.expr("pts[size(pts) - 1].t_end").alias("d_t"),
    )


def summaries(packed: DataFrame, keys=KEYS) -> DataFrame:
    """Point count, bounds, first and last time and the bounds' midpoints."""
    lons = F.expr("transform(pts, p -> p.lon)")
    lats = F.expr("transform(pts, p -> p.lat)")
    out = packed.select(
        *keys,
        F.size("pts").cast("long").alias("n_points"),
        F.array_min(lons).alias("lon_min"), F.array_min(lats).alias("lat_min"),
        F.array_max(lons).alias("lon_max"), F.array_max(lats).alias("lat_max"),
        F.expr("pts[0].t_start").alias("t_first"), F.expr("pts[size(pts) - 1].t_end").alias("t_last"),
    )
    return out.withColumns({
        "centre_lon": (F.col("lon_min") + F.col("lon_max")) / 2,
        "centre_lat": (F.col("lat_min") + F.col("lat_max")) / 2,
        "t_centre": (F.col("t_first") + F.col("t_last")) / 2.0,
    })


def turn_angles_sql(pts: str = "pts") -> str:
    """Per interior point: signed angle (degrees, counter-clockwise
    positive, in (-180, 180]) from the incoming to the outgoing vector on the
    city plane; null when either vector has zero length."""
    def xy(i: str) -> tuple[str, str]:
        return f"({pts}[{i}].lon * {KX}D)", f"({pts}[{i}].lat * {KY}D)"
    (x0, y0), (x1, y1), (x2, y2) = xy("i - 1"), xy("i"), xy("i + 1")
    ax, ay, bx, by = f"({x1} - {x0})", f"({y1} - {y0})", f"({x2} - {x1})", f"({y2} - {y1})"
    angle = f"degrees(atan2({ax} * {by} - {ay} * {bx}, {ax} * {bx} + {ay} * {by}))"
    zero = f"(({ax} = 0 AND {ay} = 0) OR ({bx} = 0 AND {by} = 0))"
    return (f"transform(sequence(1, size({pts}) - 2), i -> named_struct('seq', i, "
            f"'angle_deg', if({zero}, CAST(NULL AS DOUBLE), {angle})))")


def sharp_turns(packed: DataFrame, threshold_deg: float, keys=KEYS) -> DataFrame:
    """Turns sharper than ``threshold_deg``: direction 0 left, 1 right."""
    withturns = packed.filter(F.size("pts") >= 3).select(*keys, F.inline(F.expr(turn_angles_sql())))
    kept = withturns.filter(F.abs(F.col("angle_deg")) > threshold_deg)
    return kept.select(*keys, F.col("seq").cast("int"), "angle_deg",
                       F.when(F.col("angle_deg") > 0, 0).otherwise(1).alias("direction"))


def _stay_runs(lon: np.ndarray, lat: np.ndarray, ts: np.ndarray, dist_m: float, secs: int) -> Iterator[tuple[int, int]]:
    # The walk looks at one pair of points at a time, for which plain floats are
    # many times faster than numpy; what depends on one point is computed once.
    lam, phi, times = np.radians(lon), np.radians(lat), ts.tolist()
    lam, phi, cos_phi = lam.tolist(), phi.tolist(), np.cos(phi).tolist()

    def near(i: int, j: int) -> bool:
        a = sin((phi[j] - phi[i]) / 2) ** 2 + cos_phi[i] * cos_phi[j] * sin((lam[j] - lam[i]) / 2) ** 2
        return 2 * EARTH_RADIUS_M * asin(sqrt(min(1.0, a))) <= dist_m

    n = len(times)
    i = 0
    while i < n:
        j = i
        # Extend while the next point stays within dist_m of the anchor.
        while j + 1 < n and near(i, j + 1):
            j += 1
        if times[j] - times[i] >= secs:
            yield i, j
            i = j + 1
        else:
            i += 1


def stay_points(packed: DataFrame, dist_m: float, secs: int) -> DataFrame:
    """Stay points: from each anchor the longest run of consecutive points
    within ``dist_m`` of it; a run lasting at least ``secs`` (t_start to
    t_start) is a stay and the walk resumes after it, otherwise at the next
    point.  The walk is sequential, so it runs per packed row in Arrow
    batches (``mapInPandas``), without any shuffle."""
    arrays = packed.select(
        "entity_id", "trip_start",
        F.expr("transform(pts, p -> p.lon)").alias("lon"), F.expr("transform(pts, p -> p.lat)").alias("lat"),
        F.expr("transform(pts, p -> p.t_start)").alias("ts"), F.expr("transform(pts, p -> p.t_end)").alias("te"),
    )
    schema = ("entity_id string, trip_start long, first_seq int, lon double, lat double, "
              "arrive long, leave long, n_points int")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for eid, start, lon, lat, ts, te in zip(pdf["entity_id"], pdf["trip_start"], pdf["lon"], pdf["lat"],
                                                    pdf["ts"], pdf["te"]):
                lon, lat = np.asarray(lon, dtype=float), np.asarray(lat, dtype=float)
                ts, te = np.asarray(ts, dtype=np.int64), np.asarray(te, dtype=np.int64)
                for i, j in _stay_runs(lon, lat, ts, dist_m, secs):
                    rows.append((eid, int(start), i, float(lon[i:j + 1].mean()), float(lat[i:j + 1].mean()),
                                 int(ts[i]), int(te[j]), j - i + 1))
            yield pd.DataFrame(rows, columns=["entity_id", "trip_start", "first_seq", "lon", "lat",
                                              "arrive", "leave", "n_points"])

    return arrays.mapInPandas(run, schema)


def micro_cell_sql(p: str, w: int, x0: int = 10_000_000, y0: int = 44_000_000) -> tuple[str, str]:
    """Grid cell ``(gx, gy)`` of a point by floor arithmetic on micro-degrees."""
    gx = f"cast(floor((round({p}.lon * 1000000D) - {x0}) / {w}D) as bigint)"
    gy = f"cast(floor((round({p}.lat * 1000000D) - {y0}) / {w}D) as bigint)"
    return gx, gy


def transitions(packed: DataFrame, w: int, hour_origin: int | None = None) -> DataFrame:
    """Step transitions between the cells of consecutive points.

    A step from cell A to cell B counts one 'stay' for A when equal, else one
    'out' for A and one 'in' for B.  With ``hour_origin`` the cell also
    carries the point's hour ``floor((t_start - origin) / 3600)``.
    """
    def cell(p: str) -> str:
        gx, gy = micro_cell_sql(p, w)
        hour = "0L" if hour_origin is None else f"cast(floor(({p}.t_start - {hour_origin}) / 3600D) as bigint)"
        return f"named_struct('gx', {gx}, 'gy', {gy}, 'hour', {hour})"
    a, b = cell("a"), cell("b")
    steps = (f"flatten(zip_with(slice(pts, 1, size(pts) - 1), slice(pts, 2, size(pts) - 1), (a, b) -> "
             f"transform(array(named_struct('ca', {a}, 'cb', {b})), z -> if(z.ca = z.cb, "
             f"array(named_struct('c', z.ca, 'kind', 'stay')), "
             f"array(named_struct('c', z.ca, 'kind', 'out'), named_struct('c', z.cb, 'kind', 'in'))))[0]))")
    ev = packed.select(F.inline(F.expr(steps)))
    keys = ["gx", "gy"] + ([] if hour_origin is None else ["hour"])
    ev = ev.select(*[F.col(f"c.{k}").alias(k) for k in keys], "kind")
    return ev.groupBy(*keys, "kind").agg(F.count(F.lit(1)).alias("n"))
