"""Jobs over person sightings exported from the search index.

Every job starts from :func:`geoloom.sources.search_hits.sightings`, the
cleaned point table ``(hit_id, person_id, lon, lat, t)``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions.geo import DAY_S, MONTH_START
from geoloom.operators import layout, profile
from geoloom.operators.archive import search_archive, tile_report, write_archive
from geoloom.operators.companions import companion_pairs, companions_by_id, public_columns
from geoloom.operators.dbscan import dbscan
from geoloom.operators.exposure import nearest_recent
from geoloom.operators.quadtree_store import add_points, with_cells, write_history
from geoloom.operators.sequence import sequence_within
from geoloom.plans.roads import POLLUTANTS, readings
from geoloom.session import shared_folder, stored
from geoloom.sources.query_files import load_lines, st_windows
from geoloom.sources.search_hits import read_search_hits, sighting_quarantine, sightings

# Tile layout of sightings: 3-day time bands, then a 0.05 degree grid.
BAND_S = 259200
TILE_MICRO = 50000
# Margin of the replicated layout, in micro-degrees.
MARGIN_MICRO = 5000
# Split day for move-in detection: 2025-03-15 00:00 UTC.
MOVE_IN_SPLIT = 1741996800
# First two weeks of the month, closed.
RESIDENT_PERIOD = (MONTH_START, 1741996800)


def load_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return sightings(read_search_hits(spark, data_dir))


def sighting_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sightings, one row per hit id."""
    return load_sightings(spark, data_dir).select("hit_id", "person_id", "lon", "lat", "t")


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile: bounding box, time range, distinct persons, rows."""
    return profile.summary(load_sightings(spark, data_dir), "person_id")


def temporal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact time quantiles at 10, 25, 50, 75 and 90 percent."""
    return profile.exact_quantiles(load_sightings(spark, data_dir), [0.1, 0.25, 0.5, 0.75, 0.9])


def daily_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings per UTC calendar day."""
    return profile.daily_counts(load_sightings(spark, data_dir))


def most_frequent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most sighted persons."""
    return profile.most_frequent(load_sightings(spark, data_dir), "person_id", 10)


def night_active_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons sighted between 23:00 and 05:00 UTC, with their night count."""
    return profile.active_in_hours(load_sightings(spark, data_dir), "person_id", 23, 5)


def permanent_residents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons sighted at least 20 times in the first two weeks."""
    t0, t1 = RESIDENT_PERIOD
    return profile.frequent_in_period(load_sightings(spark, data_dir), "person_id", t0, t1, 20)


def new_move_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons seen at most 3 times before the 15th and at least 10 after."""
    return profile.moved_in(load_sightings(spark, data_dir), "person_id", MOVE_IN_SPLIT, 3, 10)


def sliding_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings in hour-long windows starting every half hour."""
    return profile.sliding_counts(load_sightings(spark, data_dir), MONTH_START, 3600, 1800)


def events_to_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's sightings as one time-ordered trajectory (seq from 0);
    persons seen once are dropped."""
    pts = load_sightings(spark, data_dir)
    counts = pts.groupBy("person_id").agg(F.count(F.lit(1)).alias("_n"))
    multi = pts.join(counts.filter(F.col("_n") >= 2).select("person_id"), "person_id", "left_semi")
    seq = sequence_within(multi, ["person_id"], "t", ["hit_id"])
    return seq.select("person_id", "seq", "hit_id", "t", "lon", "lat")


def tiled_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings with their time-band-then-grid tile ``(band, gx, gy)``."""
    return layout.grid_tile(load_sightings(spark, data_dir), MONTH_START, BAND_S, TILE_MICRO)


def partition_bounds_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per non-empty tile: member count and bounds, for pruning later reads."""
    b = layout.tile_bounds(tiled_sightings(spark, data_dir), ["band", "gx", "gy"])
    return b.select("band", "gx", "gy", "n_points", "lon_min", "lon_max", "lat_min", "lat_max", "t_min", "t_max")


def archived_sightings(spark: SparkSession, data_dir: str) -> str:
    """Archive all sightings by tile and return the archive's folder."""
    folder = f"{shared_folder(spark)}/{uuid.uuid4().hex}"
    points = tiled_sightings(spark, data_dir).withColumnsRenamed({"person_id": "entity_id", "hit_id": "v"})
    write_archive(points, ["band", "gx", "gy"], folder)
    return folder


def sighting_archive_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sightings in each space-time window, read from the tiles of an
    archive that can hold a match."""
    found = search_archive(spark, archived_sightings(spark, data_dir), st_windows(load_lines(spark, data_dir)))
    return found.select("window_id", F.col("v").alias("hit_id"), F.col("entity_id").alias("person_id"), "lon", "lat", "t")


def sighting_archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per space-time window, the archive tiles that its search reads and skips."""
    return tile_report(spark, archived_sightings(spark, data_dir), st_windows(load_lines(spark, data_dir)))


def grid_layout_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance and overlap of the time-band-then-grid layout."""
    return layout.layout_quality(layout.tile_bounds(tiled_sightings(spark, data_dir), ["band", "gx", "gy"]))


def replication_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies made by a layout with 5000 micro-degree margins against
    distinct points."""
    pts = load_sightings(spark, data_dir)
    agg = pts.agg(
        F.sum(layout.margin_copy_count(MONTH_START, TILE_MICRO, MARGIN_MICRO)).alias("n_rows"),
        F.count_distinct("person_id", "t", "lon", "lat").alias("n_distinct"),
    )
    return agg.select(
        F.col("n_rows").cast("long"), F.col("n_distinct").cast("long"),
        F.try_divide(F.col("n_rows").cast("double"), F.col("n_distinct")).alias("ratio"),
    )


def quadtree_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quadtree leaves over the map with at most ceil(N / 64) sightings each."""
    _, leaves = layout.quadtree_leaves(load_sightings(spark, data_dir), capacity=None, tiles=64)
    return leaves


# Sightings that a tile of the growing store holds at most.
STORE_CAPACITY = 100


def grown_store(spark: SparkSession, data_dir: str) -> str:
    """Add all sightings, one UTC day after another, to a new quadtree store and
    return its folder."""
    folder = f"{shared_folder(spark)}/{uuid.uuid4().hex}"
    points = with_cells(load_sightings(spark, data_dir)).select(
        F.col("person_id").alias("entity_id"), "lon", "lat", "t", F.col("hit_id").alias("v"), "cell",
        layout.floor_div(F.col("t"), DAY_S).alias("day"))
    # Sorted by day, so that each batch reads little more than its own rows.
    points = stored(points.hint("rebalance", "day").sortWithinPartitions("day"))
    for day, in points.select("day").distinct().sort("day").collect():
        add_points(spark, folder, points.filter(F.col("day") == day).drop("day"), day, STORE_CAPACITY)
    return folder


def growing_sighting_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tile of a quadtree store that takes in one day after another: its
    sightings, and when and how often it was written (days since 1970)."""
    return write_history(spark, grown_store(spark, data_dir))


# Tiles of the sort-tile-recursive layouts.
STR_TILES = 64
STR_SAMPLE = 0.2
STR_MARGIN_DEG = 0.005


def str_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings assigned to ~64 equal-count sort-tile-recursive tiles."""
    tiled = layout.str_tiles(load_sightings(spark, data_dir), STR_TILES, STR_SAMPLE)
    return tiled.select("hit_id", "person_id", "lon", "lat", "t", "strip", "slab", "tile")


def space_time_str_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort-tile-recursive tiles per 3-day band with overlap margins.

    One row per band and tile: members, copies (points within the margin of
    the tile's box, members included) and the member bounds.
    """
    pts = load_sightings(spark, data_dir).withColumn(
        "band", layout.floor_div(F.col("t") - MONTH_START, BAND_S))
    tiled = layout.str_tiles(pts, 16, STR_SAMPLE, group_cols=["band"])
    bounds = layout.tile_bounds(tiled, ["band", "tile"])
    boxes = bounds.select("band", "tile", "lon_min", "lon_max", "lat_min", "lat_max")
    # Copies: points of the band inside a tile's box widened by the margin.
    # Boxes are few per band (bounded by the tile count) and joined on band.
    m = STR_MARGIN_DEG
    near = pts.join(F.broadcast(boxes), "band").filter(
        F.col("lon").between(F.col("lon_min") - m, F.col("lon_max") + m)
        & F.col("lat").between(F.col("lat_min") - m, F.col("lat_max") + m)
    )
    copies = near.groupBy("band", "tile").agg(F.count(F.lit(1)).alias("n_copies"))
    return bounds.join(copies, ["band", "tile"], "left").select(
        "band", "tile", "n_points", F.coalesce("n_copies", F.lit(0)).cast("long").alias("n_copies"),
        "lon_min", "lon_max", "lat_min", "lat_max", "t_min", "t_max",
    )


def event_companion_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered pairs of sightings of different persons within 100 m and 60 s."""
    return public_columns(companion_pairs(load_sightings(spark, data_dir), 100.0, 60))


def companions_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person, whom they met within 100 m and 60 s, how often, when first."""
    return companions_by_id(companion_pairs(load_sightings(spark, data_dir), 100.0, 60))


def event_dbscan_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """DBSCAN clusters of sightings (50 m, 5 points); the 10 largest kept."""
    return dbscan(load_sightings(spark, data_dir), eps_m=50.0, min_points=5, keep=10)


# A sighting is exposed to readings of the hour before it.
EXPOSURE_S = 3600


def person_air_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person and pollutant, the mean and the highest value that the nearest
    station showed at the person's sightings."""
    seen = stored(load_sightings(spark, data_dir))
    kinds = F.explode(F.array(*map(F.lit, POLLUTANTS))).alias("kind")
    values = readings(spark, data_dir).unpivot(["lon", "lat", "t"], list(POLLUTANTS), "kind", "value")
    # Sensor errors are negative.  A position that is not finite fits no station.
    finite = (F.abs("lon") < float("inf")) & (F.abs("lat") < float("inf")) & ~F.isnan("lon") & ~F.isnan("lat")
    values = values.filter((F.col("value") >= 0) & ~F.isnan("value") & finite)
    exposed = nearest_recent(seen.select("hit_id", "person_id", "lon", "lat", "t", kinds), values, EXPOSURE_S)
    return exposed.groupBy("person_id", F.col("kind").alias("pollutant")).agg(
        F.count(F.lit(1)).alias("n_sightings"), F.count("value").alias("n_exposed"),
        F.avg("value").alias("mean_value"), F.max("value").alias("max_value"))


def rejected_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sighting hits that the ingest rejects, each with the reason."""
    return sighting_quarantine(read_search_hits(spark, data_dir))
