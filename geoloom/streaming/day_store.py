"""Daily vehicle trajectories, kept complete from a stream of camera passages.

Each batch of the stream is merged into the vehicle days that it has passages
for, and these are written as new versions; all other days stay as they are.
The latest version of a vehicle day holds all its passages, so passages may
arrive in any order and however late, and no state is kept between batches.
Repeated passages are recognised by hit id within their day, which makes it
harmless to merge a batch again after a failure.

The versions are in the standard trajectory format (``d``, ``points``).  The
column ``hit_ids`` names the hit behind each point.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geoloom.functions.geo import DAY_S

DAYS = ("d string, points array<struct<lon: double, lat: double, t: array<bigint>, v: string>>,"
        " hit_ids array<string>, version bigint, day date")


def _versions(spark: SparkSession, folder: str) -> DataFrame:
    try:
        return spark.read.schema(DAYS).parquet(f"{folder}/days")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], DAYS)


def _latest(versions: DataFrame) -> DataFrame:
    last = F.max_by(F.struct("points", "hit_ids"), "version").alias("last")
    return versions.groupBy("d", "day").agg(last).select("d", "day", "last.*")


def merge_passages(spark: SparkSession, folder: str, passages: DataFrame, version: int) -> None:
    """Merge ``passages`` (``hit_id, vehicle_id, t, camera_id, lon, lat``) into
    the vehicle days stored in ``folder``; ``version`` grows from batch to batch."""
    point = F.struct("lon", "lat", F.array("t").alias("t"), F.col("camera_id").alias("v"))
    day = F.date_from_unix_date(F.floor(F.col("t") / DAY_S).cast("int"))
    new = passages.dropDuplicates(["hit_id"]).select(
        F.col("vehicle_id").alias("d"), day.alias("day"), F.col("t").alias("at"), "hit_id", point.alias("point"))
    # Days without new passages are not even read: Spark prunes the partitions by day.
    gains = new.select("d", "day").distinct()
    held = _latest(_versions(spark, folder).join(gains, ["day", "d"], "left_semi"))
    held = held.select("d", "day", F.inline(F.arrays_zip("hit_ids", "points"))).select(
        "d", "day", F.col("points.t")[0].alias("at"), F.col("hit_ids").alias("hit_id"), F.col("points").alias("point"))
    # A new hit that is stored already must not make its day a changed one.
    new = new.join(held.select("d", "day", "hit_id"), ["d", "day", "hit_id"], "left_anti")
    merged = new.withColumn("_new", F.lit(True)).unionByName(held.withColumn("_new", F.lit(False)))
    days = merged.groupBy("d", "day").agg(
        F.array_sort(F.collect_list(F.struct("at", "hit_id", "point"))).alias("hits"), F.bool_or("_new").alias("_new"))
    changed = days.filter("_new").select(
        "d", F.col("hits.point").alias("points"), F.col("hits.hit_id").alias("hit_ids"),
        F.lit(version).cast("long").alias("version"), "day")
    changed.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(f"{folder}/days")


def keep_days(stream: DataFrame, folder: str) -> StreamingQuery:
    """Start merging the passages of ``stream`` into ``folder``.

    Takes in what has arrived and ends; started again on the same folder, it
    goes on with what is new.
    """
    def merge(batch: DataFrame, number: int) -> None:
        held = batch.persist()
        merge_passages(batch.sparkSession, folder, held, number)
        held.unpersist()

    return (stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{folder}/progress")
            .trigger(availableNow=True).start())


def vehicle_days(spark: SparkSession, folder: str) -> DataFrame:
    """The stored days with at least two passages, ``d, day, points``, points
    in order of time, then hit id.  A single passage waits in the store until
    another of its day arrives."""
    return _latest(_versions(spark, folder)).filter(F.size("points") >= 2).select("d", "day", "points")
