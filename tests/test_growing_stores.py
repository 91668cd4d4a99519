"""The quadtree store and the vehicle day store against plain versions, over
batches that arrive late, repeat and overfill tiles."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from geoloom.operators.quadtree_store import add_points, search_points, tile_log, with_cells, write_history
from geoloom.plans import sightings
from geoloom.streaming.day_store import keep_days, merge_passages, vehicle_days

DAY = 86_400
POINT = "entity_id string, lon double, lat double, t bigint, v string"


def plain_history(batches, capacity):
    """Tiles, their points and the batches that wrote them, one batch at a time."""
    tiles, writes = {"": ((10_000_000, 10_400_000, 44_000_000, 44_300_000), [])}, defaultdict(set)
    for number, batch in batches:
        for p in batch:
            x, y = round(p[1] * 1e6), round(p[2] * 1e6)
            for key, ((x0, x1, y0, y1), held) in tiles.items():
                if x0 <= x < x1 and y0 <= y < y1:
                    held.append((x, y))
                    writes[key].add(number)
        while full := [k for k, (_, held) in tiles.items() if len(held) > capacity and len(k) < 12]:
            for key in full:
                (x0, x1, y0, y1), held = tiles.pop(key)
                mx, my = (x0 + x1) // 2, (y0 + y1) // 2
                for digit, box in enumerate([(x0, mx, y0, my), (mx, x1, y0, my), (x0, mx, my, y1), (mx, x1, my, y1)]):
                    inside = [q for q in held if box[0] <= q[0] < box[1] and box[2] <= q[1] < box[3]]
                    tiles[key + str(digit)] = (box, inside)
                    if inside:
                        writes[key + str(digit)].add(number)
    return {(k, len(held), min(writes[k]), max(writes[k]), len(writes[k])) for k, (_, held) in tiles.items() if held}


@pytest.fixture(scope="module")
def batches():
    r = random.Random(5)
    spot = lambda i: (f"p{i}", round(r.gauss(10.1, 0.03), 6), round(r.gauss(44.1, 0.03), 6), r.randrange(10**6), str(i))
    crowd = [(f"c{i}", 10.3, 44.2, i, None) for i in range(9)]
    corners = [("sw", 10.0, 44.0, 1, "a"), ("off", 10.4, 44.1, 1, "b"), ("off", 10.1, 43.9, 1, "c")]
    return [(3, [spot(i) for i in range(4)]), (4, [spot(i) for i in range(40)] + crowd[:5]), (7, corners + crowd[5:]),
            (9, [("far", 10.39, 44.01, 5, "z")])]


@pytest.fixture(scope="module")
def store(spark, batches, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("store"))
    for number, rows in batches:
        add_points(spark, folder, with_cells(spark.createDataFrame(rows, POINT)), number, 5)
    return folder


def test_tiles_and_their_writes_match_a_plain_quadtree(spark, store, batches):
    assert {tuple(r) for r in write_history(spark, store).collect()} == plain_history(batches, 5)


def test_adding_a_batch_again_changes_nothing_and_an_older_one_is_refused(spark, store, batches):
    before = tile_log(spark, store).count()
    add_points(spark, store, with_cells(spark.createDataFrame(batches[-1][1], POINT)), 9, 5)
    assert tile_log(spark, store).count() == before
    with pytest.raises(ValueError, match="comes after"):
        add_points(spark, store, with_cells(spark.createDataFrame(batches[0][1], POINT)), 5, 5)


def test_one_load_gives_the_tiles_of_many(spark, store, batches, scratch):
    everything = spark.createDataFrame([p for _, rows in batches for p in rows], POINT)
    add_points(spark, scratch, with_cells(everything), 1, 5)
    tiles = lambda folder: {(r.quadkey, r.n_points) for r in write_history(spark, folder).collect()}
    assert tiles(scratch) == tiles(store)


def test_old_points_are_written_again_only_when_their_tile_splits(spark, scratch):
    spot = [(f"p{i}", 10.1, 44.1, i, None) for i in range(6)]
    for number, rows in enumerate([spot[:3], spot[3:4], spot[4:5], spot[5:]]):
        add_points(spark, scratch, with_cells(spark.createDataFrame(rows, POINT)), number, 5)
    parts = spark.read.parquet(f"{scratch}/points").groupBy("part").count().collect()
    assert sorted(r["count"] for r in parts) == [1, 1, 3, 6]


def test_search_finds_each_stored_point_in_the_windows(spark, store, batches):
    windows = [(1, 10.0, 44.0, 10.1, 44.1, 0, 500_000), (2, 10.3, 44.2, 10.3, 44.2, 3, 7), (3, 9.0, 40.0, 11.0, 45.0, 0, 10**7)]
    got = search_points(spark, store, spark.createDataFrame(
        windows, "window_id int, xmin double, ymin double, xmax double, ymax double, t0 bigint, t1 bigint"))
    stored = [p for _, rows in batches for p in rows if p[0] != "off"]
    want = [(w[0], *p) for w in windows for p in stored
            if w[1] <= p[1] <= w[3] and w[2] <= p[2] <= w[4] and w[5] <= p[3] <= w[6]]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_sightings_of_several_days_grow_the_same_tiles(spark, data_root, scratch):
    hits = pq.read_table(f"{data_root}/odd/search_hits.parquet")
    seen = pc.struct_field(hits["_source"], "gxsj")
    # Text order is the order of time here, as all times have ten digits.
    some = pc.and_(pc.greater_equal(seen, "1741046400"), pc.less(seen, "1741392000"))
    pq.write_table(hits.filter(some), f"{scratch}/search_hits.parquet")
    days = defaultdict(list)
    for r in sightings.sighting_ingest(spark, scratch).collect():
        days[r.t // DAY].append((r.person_id, r.lon, r.lat, r.t, r.hit_id))
    got = {tuple(r) for r in sightings.growing_sighting_store(spark, scratch).collect()}
    assert len(days) >= 4 and got == plain_history(sorted(days.items()), 100)


PASSAGE = "hit_id string, vehicle_id string, t bigint, camera_id string, lon double, lat double"


def passages():
    r = random.Random(8)
    rows = [(f"h{i}", f"v{r.randrange(6)}", r.randrange(4 * DAY), f"cam{i % 3}", 10.0 + i % 3, 44.0) for i in range(60)]
    rows += [("x2", "tie", 50, "cam1", 11.0, 44.0), ("x1", "tie", 50, "cam0", 10.0, 44.0), ("alone", "one", 7, "cam0", 10.0, 44.0)]
    r.shuffle(rows)
    return rows + rows[:20]


def plain_days(rows):
    days = defaultdict(list)
    for hit, vehicle, t, camera, lon, lat in sorted(set(rows), key=lambda p: (p[2], p[0])):
        days[vehicle, datetime.date(1970, 1, 1) + datetime.timedelta(t // DAY)].append((lon, lat, [t], camera))
    return {k: v for k, v in days.items() if len(v) >= 2}


def test_vehicle_days_are_complete_whatever_the_order_of_arrival(spark, scratch):
    rows = passages()
    for i in range(0, len(rows), 20):
        spark.createDataFrame(rows[i:i + 20], PASSAGE).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    stream = spark.readStream.schema(PASSAGE).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
    keep_days(stream, f"{scratch}/out").awaitTermination()
    got = {(r.d, r.day): [tuple(p) for p in r.points] for r in vehicle_days(spark, f"{scratch}/out").collect()}
    assert got == plain_days(rows)


def test_days_without_new_passages_are_not_written(spark, scratch):
    rows = [("a", "v", 1, "c", 10.0, 44.0), ("b", "v", 2, "c", 10.0, 44.0), ("c", "w", 3, "c", 10.0, 44.0)]
    merge_passages(spark, scratch, spark.createDataFrame(rows, PASSAGE), 0)
    late = [rows[0], ("d", "w", 1, "c", 10.0, 44.0)]
    merge_passages(spark, scratch, spark.createDataFrame(late, PASSAGE), 1)
    versions = spark.read.parquet(f"{scratch}/days").select("d", "version", F.size("points").alias("n")).collect()
    assert {tuple(r) for r in versions} == {("v", 0, 2), ("w", 0, 1), ("w", 1, 2)}
