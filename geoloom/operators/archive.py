"""Archives of point events that are stored by tile.

An archive is a folder with ``events``, in the standard event format and
partitioned by tile, and ``manifest``, with the number and the bounds of the
events in each tile.  A search looks up its windows in the manifest and reads
only the tiles that can hold a match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.operators.joins import join_boxes
from geoloom.operators.layout import tile_bounds, write_clustered
from geoloom.sources.standard import events, point_events

WINDOW_BOX = ("xmin", "ymin", "xmax", "ymax")


def write_archive(points: DataFrame, tile: Sequence[str], folder: str) -> None:
    """Archive ``points`` (``entity_id, lon, lat, t, v``) in a new folder, by
    the tile that the columns ``tile`` name."""
    named = points.withColumn("tile", F.concat_ws("_", *tile))
    # Within a tile rows are dealt out by time, so that a full tile is written by many tasks.
    write_clustered(point_events(named, "tile", "t"), f"{folder}/events", ["tile", "t"], ["tile"])
    tile_bounds(named, ["tile"]).write.parquet(f"{folder}/manifest")


def tiles_of_windows(spark: SparkSession, folder: str, windows: DataFrame) -> DataFrame:
    """Pairs ``window_id, tile`` where the tile's bounds meet the window."""
    during = (F.col("t_min") <= F.col("t1")) & (F.col("t_max") >= F.col("t0"))
    meets = (
        during & (F.col("lon_min") <= F.col("xmax")) & (F.col("lon_max") >= F.col("xmin"))
        & (F.col("lat_min") <= F.col("ymax")) & (F.col("lat_max") >= F.col("ymin")))
    manifest = spark.read.parquet(f"{folder}/manifest")
    return join_boxes(manifest, windows, ("lon_min", "lat_min", "lon_max", "lat_max"), WINDOW_BOX, meets).select("window_id", "tile")


def tile_report(spark: SparkSession, folder: str, windows: DataFrame) -> DataFrame:
    """Per window the tiles that a search reads and skips."""
    n_tiles = spark.read.parquet(f"{folder}/manifest").count()
    read = tiles_of_windows(spark, folder, windows).groupBy("window_id").agg(F.count(F.lit(1)).alias("n"))
    n = F.coalesce("n", F.lit(0)).cast("long")
    return windows.select("window_id").join(read, "window_id", "left").select(
        "window_id", n.alias("n_read"), (F.lit(n_tiles) - n).alias("n_skipped"))


def search_archive(spark: SparkSession, folder: str, windows: DataFrame) -> DataFrame:
    """Pairs of windows (``window_id, xmin, ymin, xmax, ymax, t0, t1``) and
    archived events inside them, all ends included: ``window_id, entity_id,
    lon, lat, t, v``."""
    # As many names as the archive has tiles at most, whatever its number of events.
    tiles = [r.tile for r in tiles_of_windows(spark, folder, windows).select("tile").distinct().collect()]
    stored = spark.read.parquet(f"{folder}/events").filter(F.col("tile").isin(tiles))
    found = events(stored).select("entity_id", F.col("xmin").alias("lon"), F.col("ymin").alias("lat"), F.col("t_start").alias("t"), "v")
    inside = (
        F.col("lon").between(F.col("xmin"), F.col("xmax")) & F.col("lat").between(F.col("ymin"), F.col("ymax"))
        & F.col("t").between(F.col("t0"), F.col("t1")))
    return join_boxes(found, windows, ("lon", "lat", "lon", "lat"), WINDOW_BOX, inside).select(
        "window_id", "entity_id", "lon", "lat", "t", "v")
