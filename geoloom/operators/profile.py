"""Point analytics: dataset profile, time quantiles, counts per id and slot.

All functions take a point table with ``lon, lat, t`` and an id column and
return small aggregates computed with partial (map-side) aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoloom.functions.geo import DAY_S, utc_date, utc_hour

# Width of the coarse time buckets used to locate exact quantiles.
QUANTILE_BUCKET_S = 3600


def summary(points: DataFrame, id_col: str) -> DataFrame:
    """One row: bounding box, first and last time, distinct ids, row count."""
    return points.agg(
        F.min("lon").alias("lon_min"),
        F.min("lat").alias("lat_min"),
        F.max("lon").alias("lon_max"),
        F.max("lat").alias("lat_max"),
        F.min("t").alias("t_min"),
        F.max("t").alias("t_max"),
        F.count_distinct(id_col).alias("n_persons"),
        F.count(F.lit(1)).alias("n_points"),
    )


def exact_quantiles(points: DataFrame, probs: Sequence[float], t_col: str = "t") -> DataFrame:
    """Exact lower quantiles ``(p, t)``: the smallest t with at least
    ``ceil(p * N)`` values at or below it.

    Two distributed passes instead of one global sort: counts per hour
    bucket (a table bounded by the time span) locate the bucket holding each
    target rank, then counts per second inside only those buckets give the
    exact value.
    """
    spark = points.sparkSession
    t = points.select(F.col(t_col).alias("t")).filter(F.col("t").isNotNull())
    t = t.withColumn("b", F.floor(F.col("t") / QUANTILE_BUCKET_S).cast("long"))
    buckets = t.groupBy("b").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy("b")
    buckets = buckets.withColumn("cum", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    total = buckets.agg(F.sum("n").alias("N"))
    ps = spark.createDataFrame([(float(p),) for p in probs], "p double")
    targets = ps.withColumn("_one", F.lit(1)).join(total.withColumn("_one", F.lit(1)), "_one")
    targets = targets.withColumn("k", F.greatest(F.lit(1), F.ceil(F.col("p") * F.col("N"))).cast("long"))
    # Bucket holding rank k: the one whose cumulative range (cum - n, cum]
    # contains k; a band join of two tables bounded by the probabilities
    # and the number of hour buckets.
    located = targets.join(
        buckets, (F.col("cum") >= F.col("k")) & (F.col("cum") - F.col("n") < F.col("k"))
    ).select("p", "k", "b", (F.col("cum") - F.col("n")).alias("before"))
    wanted = located.select("b").distinct()
    per_t = t.join(F.broadcast(wanted), "b").groupBy("b", "t").agg(F.count(F.lit(1)).alias("n"))
    wt = Window.partitionBy("b").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    per_t = per_t.withColumn("cum_in", F.sum("n").over(wt))
    res = (
        located.join(per_t, "b")
        .filter(F.col("before") + F.col("cum_in") >= F.col("k"))
        .groupBy("p")
        .agg(F.min("t").alias("t"))
    )
    return res.select("p", "t")


def approx_quantiles(points: DataFrame, probs: Sequence[float], accuracy: int = 10000,
                     t_col: str = "t") -> DataFrame:
    """Approximate quantiles ``(p, t)`` from one sketch aggregation; rank
    error is at most ``N / accuracy``."""
    arr = F.percentile_approx(F.col(t_col), [float(p) for p in probs], accuracy)
    row = points.agg(arr.alias("q"))
    pcol = F.array(*[F.lit(float(p)) for p in probs])
    return row.select(F.inline(F.arrays_zip(pcol.alias("p"), F.col("q").alias("t")))).select(
        F.col("p").cast("double").alias("p"), F.col("t").cast("long").alias("t")
    )


def daily_counts(points: DataFrame) -> DataFrame:
    """Points per UTC calendar day."""
    return points.groupBy(utc_date("t").alias("day")).agg(F.count(F.lit(1)).alias("n_points"))


def most_frequent(points: DataFrame, id_col: str, n: int) -> DataFrame:
    """Top ``n`` ids by row count, ties to the smaller id, ranked from 1."""
    counts = points.groupBy(id_col).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc(id_col)).limit(n)
    w = Window.orderBy(F.desc("n"), F.asc(id_col))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), id_col, "n")


def hour_in_zone(t: str, start_hour: int, end_hour: int):
    """True when the UTC hour of ``t`` is in ``[start, end)``, wrapping midnight."""
    h = utc_hour(t)
    if start_hour <= end_hour:
        return (h >= start_hour) & (h < end_hour)
    return (h >= start_hour) | (h < end_hour)


def active_in_hours(points: DataFrame, id_col: str, start_hour: int, end_hour: int) -> DataFrame:
    """Ids seen in the nightly zone ``[start, end)`` with their number of sightings."""
    night = points.filter(hour_in_zone("t", start_hour, end_hour))
    return night.groupBy(id_col).agg(F.count(F.lit(1)).alias("n_night"))


def frequent_in_period(points: DataFrame, id_col: str, t0: int, t1: int, min_count: int) -> DataFrame:
    """Ids with at least ``min_count`` rows in the closed period ``[t0, t1]``."""
    p = points.filter(F.col("t").between(t0, t1))
    return p.groupBy(id_col).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)


def moved_in(points: DataFrame, id_col: str, split_t: int, max_before: int, min_after: int) -> DataFrame:
    """Ids with at most ``max_before`` rows before ``split_t`` and at least
    ``min_after`` from it on."""
    agg = points.groupBy(id_col).agg(
        F.count_if(F.col("t") < split_t).alias("n_before"),
        F.count_if(F.col("t") >= split_t).alias("n_after"),
    )
    return agg.filter((F.col("n_before") <= max_before) & (F.col("n_after") >= min_after))


def sliding_counts(points: DataFrame, origin: int, length: int, step: int) -> DataFrame:
    """Counts in windows ``[s, s + length)`` with ``s = origin + k * step``.

    Each point is copied to the ``length / step`` windows holding it by
    arithmetic, then counted with one aggregation.
    """
    if length % step:
        raise ValueError("window length must be a multiple of the step")
    copies = length // step
    last = F.floor((F.col("t") - origin) / step).cast("long") * step + origin
    starts = F.array(*[last - F.lit(i * step) for i in range(copies)])
    exploded = points.select(F.explode(starts).alias("window_start"))
    return exploded.groupBy("window_start").agg(F.count(F.lit(1)).alias("n_points")).select(
        "window_start", (F.col("window_start") + length).alias("window_end"), "n_points"
    )
