"""Jobs over vehicle camera passages: trajectories, cloned plates, attribute
profiles and time quantiles."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions.geo import haversine_m
from geoloom.operators.profile import approx_quantiles
from geoloom.operators.sequence import sequence_within
from geoloom.session import read_table, shared_folder
from geoloom.sources.search_hits import (
    camera_passages, located_passages, passage_attributes, passage_quarantine, passages, read_search_hits,
    stream_search_hits)
from geoloom.streaming.day_store import keep_days, vehicle_days
from geoloom.streaming.running_counts import count_passages, hourly_flow

# Speed above which consecutive passages are impossible for one vehicle, m/s.
MAX_PLAUSIBLE_MS = 50.0
ATTRIBUTES = ["vehicleType", "attribute1", "attribute2", "attribute3"]


def load_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return passages(read_search_hits(spark, data_dir), read_table(spark, data_dir, "camera_sites"))


def vehicle_trajectory_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages grouped per vehicle into time-ordered trajectories
    (seq from 0); vehicles with a single passage are dropped."""
    p = load_passages(spark, data_dir)
    counts = p.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2)
    multi = p.join(counts.select("vehicle_id"), "vehicle_id", "left_semi")
    s = sequence_within(multi, ["vehicle_id"], "t", ["hit_id"])
    return s.select("vehicle_id", "seq", "t", "hit_id", "camera_id", "lon", "lat")


def _steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive passage pairs of each vehicle, joined on (vehicle, seq)
    so a vehicle with very many passages is still spread over tasks."""
    tr = vehicle_trajectory_ingest(spark, data_dir)
    prev = tr.select("vehicle_id", (F.col("seq") + 1).alias("seq"), F.col("camera_id").alias("camera_from"),
                     F.col("t").alias("t_from"), F.col("lon").alias("lon0"), F.col("lat").alias("lat0"))
    j = tr.join(prev, ["vehicle_id", "seq"])
    j = j.withColumns({"dist_m": haversine_m("lon0", "lat0", "lon", "lat"), "dt": F.col("t") - F.col("t_from")})
    j = j.withColumn("speed", F.when(F.col("dt") != 0, F.col("dist_m") / F.col("dt")))
    bad = (F.col("speed") > MAX_PLAUSIBLE_MS) | ((F.col("dt") == 0) & (F.col("dist_m") > 0))
    return j.filter(bad)


def fake_plate_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive passages of one vehicle implying over 50 m/s."""
    s = _steps(spark, data_dir)
    return s.select("vehicle_id", F.col("seq").cast("int"), "camera_from", F.col("camera_id").alias("camera_to"),
                    "t_from", F.col("t").alias("t_to"), "dist_m", "speed")


def fake_plate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles with impossible consecutive passages, a sign of cloned plates."""
    s = _steps(spark, data_dir)
    return s.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("n_impossible"), F.max("speed").alias("max_speed"))


def attribute_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of each descriptive passage attribute (exact text)."""
    p = passage_attributes(read_search_hits(spark, data_dir))
    long = p.select(F.inline(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"))
                                       for a in ATTRIBUTES])))
    counts = long.filter(F.col("value").isNotNull()).groupBy("attribute").agg(
        F.count_distinct("value").alias("n_distinct"))
    names = spark.createDataFrame([(a,) for a in ATTRIBUTES], "attribute string")
    return names.join(counts, "attribute", "left").select(
        "attribute", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"))


def approx_temporal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate passage-time quantiles at 1 to 99 percent."""
    p = load_passages(spark, data_dir)
    return approx_quantiles(p, [i / 100 for i in range(1, 100)])


def camera_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages and distinct vehicles per camera and hour, counted from the
    stream of camera hits until all that has arrived is in."""
    folder = f"{shared_folder(spark)}/{uuid.uuid4().hex}"
    count_passages(camera_passages(stream_search_hits(spark, data_dir)), folder).awaitTermination()
    return hourly_flow(spark, folder)


def vehicle_day_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trajectories per vehicle and UTC day, stored from the stream of camera
    hits; late passages are merged into the days that they belong to."""
    folder = f"{shared_folder(spark)}/{uuid.uuid4().hex}"
    found = located_passages(stream_search_hits(spark, data_dir), read_table(spark, data_dir, "camera_sites"))
    keep_days(found, folder).awaitTermination()
    return vehicle_days(spark, folder)


def rejected_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Camera passages that the ingest drops, each with the reason."""
    return passage_quarantine(read_search_hits(spark, data_dir), read_table(spark, data_dir, "camera_sites"))
