"""Running traffic counts from a stream of camera passages.

The stream drops repeated passages and counts by camera, hour and vehicle.
After each batch the counts that changed are appended to a table.  Counts only
grow, so the largest one per key is the current one: late passages need no
watermark, a batch that is repeated after a failure does no harm, and the
table can be read at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geoloom.functions.geo import HOUR_S

COUNTS = "camera_id string, hour_start bigint, vehicle_id string, n bigint"


def count_passages(stream: DataFrame, folder: str) -> StreamingQuery:
    """Start counting the passages of ``stream`` (``hit_id, camera_id, t,
    vehicle_id``) into ``folder``.

    Takes in what has arrived and ends; started again on the same folder, it
    goes on with what is new.  A passage without vehicle has a null id.
    """
    hour = F.col("t") - F.pmod("t", F.lit(HOUR_S))
    once = stream.select("hit_id", "camera_id", hour.alias("hour_start"), "vehicle_id").dropDuplicates(["hit_id"])
    counts = once.groupBy("camera_id", "hour_start", "vehicle_id").agg(F.count(F.lit(1)).alias("n"))

    def append(changed: DataFrame, batch: int) -> None:
        changed.write.mode("append").parquet(f"{folder}/counts")

    return (counts.writeStream.outputMode("update").foreachBatch(append)
            .option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start())


def hourly_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Passages and distinct vehicles per camera and hour, as counted so far."""
    counts = spark.read.schema(COUNTS).parquet(f"{folder}/counts")
    now = counts.groupBy("camera_id", "hour_start", "vehicle_id").agg(F.max("n").alias("n"))
    return now.groupBy("camera_id", "hour_start").agg(
        F.sum("n").alias("n_passages"), F.count("vehicle_id").alias("n_vehicles"))
