"""Readers for the on-disk standard formats of events and trajectories.

Standard events: ``shape`` (WKT), ``timeStamp`` (one instant or
``[start, end]``), ``v`` (value) and ``d`` (entity id).  Standard
trajectories: ``points`` (array of ``lon, lat, t, v``) and ``d``.

Trajectories stay packed - one row per trajectory with its points as an
array - so per-trajectory work (speeds, turns, clipping, cells visited) runs
inside the row with array functions and needs no shuffle; :func:`explode_points`
gives the long form when one row per point is wanted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions.wkt import bounds, point_wkt, with_geometry
from geoloom.session import read_table

EVENT_KINDS = ("POINT", "LINESTRING", "POLYGON")


def _event_rows(raw: DataFrame) -> DataFrame:
    ts = F.col("timeStamp")
    n = F.size(ts)
    ev = with_geometry(raw, "shape", "geom", EVENT_KINDS)
    reason = (
        F.when(F.col("geom").isNull(), F.lit("shape does not parse"))
        .when(ts.isNull() | (n < 1) | (n > 2), F.lit("time list must hold one or two instants"))
        .when(F.exists(ts, lambda x: x.isNull()), F.lit("null instant"))
        .when(F.element_at(ts, -1) < F.element_at(ts, 1), F.lit("time list is reversed"))
    )
    return ev.withColumn("reason", reason)


def events(raw: DataFrame) -> DataFrame:
    """Valid standard events, repeated rows kept.

    Columns: ``entity_id, kind, xmin, ymin, xmax, ymax, t_start, t_end, v``,
    ``geom`` (parsed geometry) for spatial work and the raw input fields
    (``EVENT_IDENTITY``) that identify an event when repeats count once.
    """
    ev = _event_rows(raw).filter(F.col("reason").isNull())
    b = bounds(F.col("geom"))
    return ev.select(
        F.trim(F.col("d")).alias("entity_id"),
        F.col("geom.kind").alias("kind"),
        b.getField("xmin").alias("xmin"), b.getField("ymin").alias("ymin"),
        b.getField("xmax").alias("xmax"), b.getField("ymax").alias("ymax"),
        F.element_at("timeStamp", 1).alias("t_start"),
        F.element_at("timeStamp", -1).alias("t_end"),
        "v",
        "geom",
        # Input fields, which together identify an event.
        F.col("shape").alias("raw_shape"), F.col("timeStamp").alias("raw_time"), F.col("d").alias("raw_d"),
    )


def point_events(points: DataFrame, *more: str) -> DataFrame:
    """``points`` (``entity_id, lon, lat, t, v``) in the standard event format,
    with the columns ``more``; :func:`events` reads back the same values."""
    return points.select(
        point_wkt(F.col("lon"), F.col("lat")).alias("shape"), F.array("t").alias("timeStamp"),
        F.col("v").cast("string").alias("v"), F.col("entity_id").alias("d"), *more)


EVENT_IDENTITY = ["raw_shape", "raw_time", "v", "raw_d"]
EVENT_COLUMNS = ["entity_id", "kind", "xmin", "ymin", "xmax", "ymax", "t_start", "t_end", "v"]


def event_quarantine(raw: DataFrame) -> DataFrame:
    """Invalid standard events with the reason they were rejected."""
    return _event_rows(raw).filter(F.col("reason").isNotNull()).select("shape", "timeStamp", "v", "d", "reason")


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events(read_table(spark, data_dir, "std_events"))


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def _valid_point(p: Column) -> Column:
    t = p.getField("t")
    return (
        _finite(p.getField("lon")) & _finite(p.getField("lat")) & t.isNotNull()
        & F.size(t).between(1, 2)
        & ~F.exists(t, lambda x: x.isNull())
        & (F.element_at(t, -1) >= F.element_at(t, 1))
    )


def trajectories(raw: DataFrame) -> DataFrame:
    """Packed valid trajectories, one row each.

    Exact repeated input rows count once.  Invalid points are dropped and
    trajectories left with under two points are dropped whole.  Columns:
    ``entity_id, trip_start, pts`` with ``pts`` an array of
    ``struct<lon, lat, t_start, t_end, v>`` in input order.
    """
    rows = raw.dropDuplicates(["d", "points"])
    kept = F.filter(F.col("points"), _valid_point)
    pts = F.transform(kept, lambda p: F.struct(
        p.getField("lon").alias("lon"), p.getField("lat").alias("lat"),
        F.element_at(p.getField("t"), 1).alias("t_start"),
        F.element_at(p.getField("t"), -1).alias("t_end"),
        p.getField("v").alias("v"),
    ))
    packed = rows.select(F.trim(F.col("d")).alias("entity_id"), pts.alias("pts"))
    packed = packed.filter(F.size("pts") >= 2)
    return packed.select("entity_id", F.try_element_at("pts", F.lit(1)).getField("t_start").alias("trip_start"), "pts")


def trajectory_quarantine(raw: DataFrame) -> DataFrame:
    """Dropped points and trajectories with the reason.

    One row per invalid point (``seq`` is its input position) and one per
    trajectory left with under two valid points (``seq`` null).
    """
    rows = raw.dropDuplicates(["d", "points"])
    pos = rows.select(F.trim(F.col("d")).alias("entity_id"), F.posexplode_outer("points").alias("pos", "p"),
                      F.size(F.filter(F.col("points"), _valid_point)).alias("n_valid"))
    bad_points = pos.filter(F.col("p").isNotNull() & ~_valid_point(F.col("p"))).select(
        "entity_id", F.col("pos").cast("int").alias("seq"), F.lit("invalid point").alias("reason"))
    short = rows.select(F.trim(F.col("d")).alias("entity_id"),
                        F.size(F.filter(F.coalesce(F.col("points"), F.array()), _valid_point)).alias("n_valid"))
    bad_trips = short.filter(F.col("n_valid") < 2).select(
        "entity_id", F.lit(None).cast("int").alias("seq"), F.lit("under two valid points").alias("reason"))
    return bad_points.unionByName(bad_trips)


def load_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    return trajectories(read_table(spark, data_dir, "std_trajectories"))


def explode_points(packed: DataFrame, keys=("entity_id", "trip_start")) -> DataFrame:
    """Long form: one row per point with ``seq`` from 0."""
    return packed.select(*keys, F.posexplode("pts").alias("seq", "p")).select(
        *keys, F.col("seq").cast("int").alias("seq"),
        "p.lon", "p.lat", "p.t_start", "p.t_end", "p.v",
    )
