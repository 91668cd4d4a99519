"""Distance-and-time self-joins of point tables (companions).

Points are bucketed on a grid whose cells are at least the distance limit
wide and on time buckets as long as the time limit, so every qualifying pair
lies in the same or a neighbouring bucket.  Buckets widen in longitude towards
the poles, band by band of latitude.  Each point is copied to the
lexicographically non-negative half of its 27 neighbours (14 keys) and joined
to the other side's own bucket: every unordered pair is produced exactly
once, without a cartesian product and without a deduplicating shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoloom.functions.geo import EARTH_RADIUS_M, haversine_m

# Half of the 3 x 3 x 3 neighbourhood, (0, 0, 0) included.
HALF_NEIGHBOURS_3D = [
    (dx, dy, dt)
    for dy in (-1, 0, 1)
    for dx in (-1, 0, 1)
    for dt in (-1, 0, 1)
    if (dy, dx, dt) >= (0, 0, 0)
]


def _band_height(dist_m: float) -> float:
    # 1% wider than the limit so rounding never splits a qualifying pair.
    return math.degrees(dist_m / EARTH_RADIUS_M) * 1.01


def lon_bucket(lon: Column, band: Column, dist_m: float) -> Column:
    """The longitude bucket of ``lon`` in a band of latitude, wide enough for
    pairs with the bands beside it."""
    lat = F.least(F.lit(90.0), (F.greatest(F.abs(band), F.abs(band + 1)) + 1) * _band_height(dist_m))
    half = F.least(F.lit(1.0), math.sin(dist_m / EARTH_RADIUS_M / 2) / F.greatest(F.lit(1e-12), F.cos(F.radians(lat))))
    return F.floor(lon / (F.degrees(2 * F.asin(half)) * 1.01)).cast("long")


def bucket_keys(points: DataFrame, dist_m: float, secs: int) -> DataFrame:
    """Add integer space-time bucket keys ``bx, by, bt``."""
    points = points.withColumn("by", F.floor(F.col("lat") / _band_height(dist_m)).cast("long"))
    return points.withColumns({
        "bx": lon_bucket(F.col("lon"), F.col("by"), dist_m),
        "bt": F.floor(F.col("t") / F.lit(max(secs, 1))).cast("long"),
    })


def companion_pairs(points: DataFrame, dist_m: float, secs: int, id_col: str = "person_id",
                    hit_col: str = "hit_id") -> DataFrame:
    """Unordered pairs of rows of different ids within ``dist_m`` metres
    (haversine) and ``secs`` seconds, limits inclusive.

    Columns: ``hit_a < hit_b``, ``person_a``, ``person_b``, ``dist_m``,
    ``dt_s`` (absolute) and each side's time ``t_a``, ``t_b``.
    """
    keyed = bucket_keys(points.select(hit_col, id_col, "lon", "lat", "t"), dist_m, secs)
    offs = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dt).alias("dt"))
                     for dx, dy, dt in HALF_NEIGHBOURS_3D])
    a = keyed.select(
        F.col(hit_col).alias("h1"), F.col(id_col).alias("p1"),
        F.col("lon").alias("x1"), F.col("lat").alias("y1"), F.col("t").alias("t1"),
        "bx", "by", "bt", F.explode(offs).alias("o"),
    ).select(
        "h1", "p1", "x1", "y1", "t1",
        (lon_bucket(F.col("x1"), F.col("by") + F.col("o.dy"), dist_m) + F.col("o.dx")).alias("bx"),
        (F.col("by") + F.col("o.dy")).alias("by"),
        (F.col("bt") + F.col("o.dt")).alias("bt"),
        ((F.col("o.dx") == 0) & (F.col("o.dy") == 0) & (F.col("o.dt") == 0)).alias("same"),
    )
    b = keyed.select(
        F.col(hit_col).alias("h2"), F.col(id_col).alias("p2"),
        F.col("lon").alias("x2"), F.col("lat").alias("y2"), F.col("t").alias("t2"),
        "bx", "by", "bt",
    )
    j = a.join(b, ["bx", "by", "bt"])
    j = j.filter((~F.col("same")) | (F.col("h1") < F.col("h2")))
    j = j.filter((F.col("p1") != F.col("p2")) & (F.abs(F.col("t1") - F.col("t2")) <= secs))
    j = j.withColumn("dist_m", haversine_m("x1", "y1", "x2", "y2")).filter(F.col("dist_m") <= dist_m)
    first = F.col("h1") < F.col("h2")
    return j.select(
        F.when(first, F.col("h1")).otherwise(F.col("h2")).alias("hit_a"),
        F.when(first, F.col("h2")).otherwise(F.col("h1")).alias("hit_b"),
        F.when(first, F.col("p1")).otherwise(F.col("p2")).alias("person_a"),
        F.when(first, F.col("p2")).otherwise(F.col("p1")).alias("person_b"),
        "dist_m",
        F.abs(F.col("t1") - F.col("t2")).cast("long").alias("dt_s"),
        F.when(first, F.col("t1")).otherwise(F.col("t2")).alias("t_a"),
        F.when(first, F.col("t2")).otherwise(F.col("t1")).alias("t_b"),
    )


def companions_by_id(pairs: DataFrame) -> DataFrame:
    """Per (person, other): meetings counted over sighting pairs, in both
    directions, and the person's own earliest time among them."""
    both = pairs.select(
        F.col("person_a").alias("person_id"), F.col("person_b").alias("other_id"), F.col("t_a").alias("t")
    ).unionByName(pairs.select(
        F.col("person_b").alias("person_id"), F.col("person_a").alias("other_id"), F.col("t_b").alias("t")
    ))
    return both.groupBy("person_id", "other_id").agg(
        F.count(F.lit(1)).alias("n_meetings"), F.min("t").alias("first_t")
    )


def public_columns(pairs: DataFrame) -> DataFrame:
    return pairs.select("hit_a", "hit_b", "person_a", "person_b", "dist_m", "dt_s")
