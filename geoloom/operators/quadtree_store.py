"""A store of point events in quadtree tiles that grows batch by batch.

A store is a folder with ``points`` and ``tiles``.  Adding a batch writes only
the tiles that gain points.  One new part under ``points`` takes the new points
by tile and, where a tile has become too full, also its old points, dealt out to
the tiles that it splits into.  ``tiles`` is a log with one row per tile that a
batch wrote or split, with the number and the bounds of the points written.
Until it splits, a tile consists of its points in all parts that the log names
for it.  Older parts are never changed, and a batch that failed halfway can be
added again.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions.geo import micro
from geoloom.operators.archive import WINDOW_BOX
from geoloom.operators.joins import join_boxes
from geoloom.operators.layout import MAP_X0, MAP_X1, MAP_Y0, MAP_Y1, QUADTREE_DEPTH, quadkey, tile_bounds

TILES = ("quadkey string, n_points bigint, lon_min double, lon_max double, lat_min double, lat_max double,"
         " t_min bigint, t_max bigint, part string, batch bigint, split boolean")
POINTS = "entity_id string, lon double, lat double, t bigint, v string, cell string, was string, quadkey string, part string"


def with_cells(points: DataFrame) -> DataFrame:
    """The points on the map, with the smallest tile that holds each as ``cell``."""
    x, y = micro("lon"), micro("lat")
    on_map = (x >= MAP_X0) & (x < MAP_X1) & (y >= MAP_Y0) & (y < MAP_Y1)
    return points.filter(on_map).withColumns({"_qx": x, "_qy": y}).withColumn("cell", quadkey()).drop("_qx", "_qy")


def tile_log(spark: SparkSession, folder: str) -> DataFrame:
    """All tiles that batches wrote or split; empty for a new store."""
    try:
        return spark.read.schema(TILES).parquet(f"{folder}/tiles")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], TILES)


def current_tiles(log: DataFrame) -> DataFrame:
    """The tiles that hold points now, with one row for each part where some lie."""
    return log.filter(~F.col("split")).join(log.filter("split").select("quadkey"), "quadkey", "left_anti").drop("split")


def _around(cells: DataFrame, digits: Column) -> DataFrame:
    """One row per cell and larger tile around it, from ``digits`` digits on."""
    sizes = F.when(digits < QUADTREE_DEPTH, F.sequence(digits, F.lit(QUADTREE_DEPTH - 1)))
    return cells.withColumn("_n", F.explode(sizes)).withColumn("_around", F.substring("cell", F.lit(1), F.col("_n")))


def _leaf(split: Column) -> Column:
    """Of all tiles around a cell, the one just inside the smallest that is ``split``."""
    return F.substring("cell", F.lit(1), F.coalesce(F.max(F.when(split, F.col("_n") + 1)), F.lit(0)))


def _placed(log: DataFrame, points: DataFrame) -> DataFrame:
    """Per ``cell`` of the points the tile that it lies in now, as ``was``."""
    split = log.filter("split").select(F.col("quadkey").alias("_around"), "split")
    around = _around(points.select("cell").distinct(), F.lit(0)).join(split, "_around", "left")
    return around.groupBy("cell").agg(_leaf(F.col("split")).alias("was"))


def _split_further(rows: DataFrame, capacity: int) -> DataFrame:
    """Per ``cell`` of the rows the tile ``quadkey`` that it lies in once all
    tiles ``was`` with over ``capacity`` rows have split."""
    counts = rows.groupBy("was", "cell").agg(F.count(F.lit(1)).alias("n"))
    around = _around(counts, F.length("was"))
    full = around.groupBy("_around").agg(F.sum("n").alias("n")).filter(F.col("n") > capacity).select("_around")
    inner = around.join(full, "_around").groupBy("cell").agg(F.max("_n").alias("_n"))
    return inner.select("cell", F.substring("cell", F.lit(1), F.col("_n") + 1).alias("quadkey"))


def _overfull(log: DataFrame, rows: DataFrame, capacity: int) -> DataFrame:
    """The tiles that have to split once they take in ``rows``, with the ``parts``
    that hold their points so far."""
    gains = rows.groupBy(F.col("was").alias("quadkey")).agg(F.count(F.lit(1)).alias("n_points"))
    sizes = gains.withColumns({"part": F.lit(None).cast("string"), "gains": F.lit(True)}).unionByName(
        log.select("quadkey", "n_points", "part", F.lit(False).alias("gains")))
    sizes = sizes.filter(F.length("quadkey") < QUADTREE_DEPTH).groupBy("quadkey").agg(
        F.sum("n_points").alias("n"), F.collect_set("part").alias("parts"), F.bool_or("gains").alias("gains"))
    return sizes.filter(F.col("gains") & (F.col("n") > capacity)).select("quadkey", "parts")


def add_points(spark: SparkSession, folder: str, points: DataFrame, batch: int, capacity: int) -> None:
    """Add ``points`` (``entity_id, lon, lat, t, v, cell``, see
    :func:`with_cells`) to the store in ``folder``.

    Batches are numbered in the order in which they are added; a batch that the
    store has already changes nothing.  Tiles with over ``capacity`` points
    split until none is left or they have the smallest size; tiles never merge.
    The tiles do not depend on how points are dealt out to batches.  Tiles that
    gain nothing are not written.
    """
    log = tile_log(spark, folder)
    newest = log.agg(F.max("batch")).first()[0]
    if newest is not None and newest >= batch:
        if log.filter(F.col("batch") == batch).isEmpty():
            raise ValueError(f"batch {batch} comes after batch {newest}")
        return
    columns = ["entity_id", "lon", "lat", "t", "v", "cell", "was"]
    added = points.join(_placed(log, points), "cell").select(columns).persist(StorageLevel.MEMORY_AND_DISK)
    full = _overfull(log, added, capacity).persist(StorageLevel.MEMORY_AND_DISK)
    # At most one name per batch so far.
    parts = [r[0] for r in full.select(F.explode("parts")).distinct().collect()]
    rows = added
    if parts:
        held = spark.read.schema(POINTS).parquet(*[f"{folder}/points/part={p}" for p in parts]).drop("was").join(
            full.select("quadkey"), "quadkey", "left_semi")
        # Counted first, then written.
        rows = added.unionByName(held.withColumnRenamed("quadkey", "was").select(columns)).persist(StorageLevel.MEMORY_AND_DISK)
    tiled = rows.join(_split_further(rows, capacity), "cell", "left").withColumn("quadkey", F.coalesce("quadkey", "was"))

    part = uuid.uuid4().hex
    written = f"{folder}/points/part={part}"
    # Full tiles are spread over tasks, small ones share a file.
    tiled.hint("rebalance", "quadkey").sortWithinPartitions("quadkey", "t").write.parquet(written)
    for used in (rows, full, added):
        used.unpersist()
    new = spark.read.schema(tiled.schema).parquet(written)
    between = F.sequence(F.length("was"), F.length("quadkey") - 1)
    split = new.filter(F.col("was") != F.col("quadkey")).select("was", "quadkey").distinct().select(
        F.explode(F.transform(between, lambda n: F.substring("quadkey", F.lit(1), n))).alias("quadkey")).distinct()
    changed = tile_bounds(new, ["quadkey"]).withColumn("split", F.lit(False)).unionByName(
        split.withColumn("split", F.lit(True)), allowMissingColumns=True)
    changed.select("*", F.lit(part).alias("part"), F.lit(batch).cast("long").alias("batch")).coalesce(1).write.mode(
        "append").parquet(f"{folder}/tiles")


def write_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per tile that holds points: their number, the first and the last batch
    that wrote it, and how many did."""
    writes = tile_log(spark, folder).groupBy("quadkey").agg(
        F.sum("n_points").alias("n_points"), F.min("batch").alias("first_written"),
        F.max("batch").alias("last_written"), F.count(F.lit(1)).alias("n_writes"), F.bool_or("split").alias("_split"))
    return writes.filter(~F.col("_split")).drop("_split")


def _within(low: str, high: str, start: str, end: str) -> Column:
    return (F.col(low) <= F.col(end)) & (F.col(high) >= F.col(start))


def search_points(spark: SparkSession, folder: str, windows: DataFrame) -> DataFrame:
    """Pairs of windows (``window_id, xmin, ymin, xmax, ymax, t0, t1``) and
    stored points inside them, all ends included: ``window_id, entity_id, lon,
    lat, t, v``.  Only tiles whose bounds meet a window are compared with it."""
    meets = (_within("lon_min", "lon_max", "xmin", "xmax") & _within("lat_min", "lat_max", "ymin", "ymax")
             & _within("t_min", "t_max", "t0", "t1"))
    hit = join_boxes(current_tiles(tile_log(spark, folder)), windows, ("lon_min", "lat_min", "lon_max", "lat_max"),
                     WINDOW_BOX, meets).select("part", "quadkey", "window_id", *WINDOW_BOX, "t0", "t1")
    points = spark.read.schema(POINTS).parquet(f"{folder}/points")
    inside = (F.col("lon").between(F.col("xmin"), F.col("xmax")) & F.col("lat").between(F.col("ymin"), F.col("ymax"))
              & F.col("t").between(F.col("t0"), F.col("t1")))
    return points.join(hit, ["part", "quadkey"]).filter(inside).select("window_id", "entity_id", "lon", "lat", "t", "v")
