"""Traffic speeds, trips between areas, archive search, running counts and
visitors, against plain Python versions on rows that the tests build."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F

from geoloom.operators.archive import search_archive, tile_report, write_archive
from geoloom.operators.grid import Grid
from geoloom.operators.traffic import Slots, traffic_speeds
from geoloom.streaming.running_counts import count_passages, hourly_flow

GRID = Grid(10_000_000, 44_000_000, 40_000, 3, 3, height=30_000)
SLOTS = Slots(0, 3600, 4)
TRIP = "trip_id string, part int, pts array<struct<lon: double, lat: double, t_start: bigint>>"


def metres(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(a))


def trips(n=40, seed=4):
    r = random.Random(seed)
    rows = [
        # Along the edge between two cells, then standing on it.
        ("edge", 0, [(10.04, 44.005, 100), (10.04, 44.02, 400), (10.04, 44.02, 700)]),
        # From one fix on a corner away from all cells but one, over a full hour's end.
        ("corner", 0, [(10.04, 44.03, 3500), (10.06, 44.05, 3700)]),
        ("outside", 0, [(11.0, 45.0, 10), (11.1, 45.0, 20)]),
        ("exact", 0, [(10.01, 44.01, 3600), (10.02, 44.01, 7200)])]
    for i in range(n):
        x, y, t, pts = r.uniform(10, 10.12), r.uniform(44, 44.09), r.randrange(12000), []
        for _ in range(r.randrange(2, 9)):
            pts.append((round(x, 6), round(y, 6), t))
            x, y, t = x + r.uniform(-0.03, 0.03), y + r.uniform(-0.03, 0.03), t + r.choice([15, 600, 1500])
        rows.append((f"t{i}", i % 2, pts))
    return rows


def share_inside(a, b, cell):
    """Where the step from a to b is inside the closed cell (lon, lat, t ranges), as shares of it."""
    u0, u1 = 0.0, 1.0
    for p, q, (low, high) in zip(a, b, cell):
        if p == q:
            if not low <= p <= high:
                return None
        else:
            ends = sorted(((low - p) / (q - p), (high - p) / (q - p)))
            u0, u1 = max(u0, ends[0]), min(u1, ends[1])
    return (u0, u1) if u1 >= u0 else None


def test_traffic_speeds_equal_a_plain_version(spark):
    rows = trips()
    raster = GRID.cells(spark).withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(SLOTS.n - 1))))
    got = {(r.cx, r.cy, r.slot): r for r in
           traffic_speeds(spark.createDataFrame(rows, TRIP), ["trip_id", "part"], raster, GRID, SLOTS).collect()}
    assert len(got) == 36
    for (cx, cy, slot), r in got.items():
        box = ((10_000_000 + 40_000 * cx, 10_040_000 + 40_000 * cx), (44_000_000 + 30_000 * cy, 44_030_000 + 30_000 * cy))
        hour = (3600 * slot, 3600 * slot + 3600)
        touch, inside, trim = [], [], []
        for _, _, pts in rows:
            exact = [(round(x * 1e6), round(y * 1e6), t) for x, y, t in pts]
            steps = list(zip(pts, pts[1:], exact, exact[1:]))
            speed = sum(metres(*a[:2], *b[:2]) for a, b, _, _ in steps) / (pts[-1][2] - pts[0][2])
            if pts[0][2] <= hour[1] and pts[-1][2] >= hour[0] and any(share_inside(a[:2], b[:2], box) for _, _, a, b in steps):
                touch.append(speed)
            if all(low <= v <= high for p in exact for v, (low, high) in zip(p, (*box, hour))):
                inside.append(speed)
            length = seconds = 0.0
            for a, b, ea, eb in steps:
                found = share_inside(ea, eb, (*box, hour))
                if found and found[1] - found[0] > 1e-12:
                    at = lambda u: (a[0] + u * (b[0] - a[0]), a[1] + u * (b[1] - a[1]))
                    length += metres(*at(found[0]), *at(found[1]))
                    seconds += (found[1] - found[0]) * (b[2] - a[2])
            if seconds:
                trim.append(length / seconds)
        for speeds, n, value in ((touch, r.n_intersect, r.speed_intersect), (inside, r.n_contain, r.speed_contain),
                                 (trim, r.n_trim, r.speed_trim)):
            assert n == len(speeds)
            assert value == (pytest.approx(mean(speeds), rel=1e-6) if speeds else None)
    assert sum(r.n_contain for r in got.values()) > 0


def square(x, y, side):
    corners = [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]
    return "POLYGON ((" + ", ".join(f"{a} {b}" for a, b in corners) + "))"


def test_archive_gives_what_a_full_search_gives(spark, scratch):
    r = random.Random(8)
    rows = [(f"p{i % 7}", f"v{i}", round(r.uniform(10, 10.4), 6), round(r.uniform(44, 44.3), 6), r.randrange(1000)) for i in range(600)]
    points = spark.createDataFrame(rows, "entity_id string, v string, lon double, lat double, t bigint")
    tiled = points.withColumn("gx", F.floor(F.col("lon") * 10)).withColumn("band", F.floor(F.col("t") / 300))
    x, y, t = rows[0][2:]
    windows = [(1, 10.1, 44.1, 10.2, 44.2, 100, 400), (2, x, y, x, y, t, t), (3, 9.0, 43.0, 11.0, 45.0, 0, 1000), (4, 12.0, 44.0, 13.0, 45.0, 0, 9)]
    asked = spark.createDataFrame(windows, "window_id bigint, xmin double, ymin double, xmax double, ymax double, t0 bigint, t1 bigint")
    write_archive(tiled, ["gx", "band"], f"{scratch}/archive")
    got = sorted((a.window_id, a.entity_id, a.v, a.lon, a.lat, a.t) for a in search_archive(spark, f"{scratch}/archive", asked).collect())
    assert got == sorted((w, *p) for w, x0, y0, x1, y1, t0, t1 in windows for p in rows
                         if x0 <= p[2] <= x1 and y0 <= p[3] <= y1 and t0 <= p[4] <= t1)
    report = {a.window_id: (a.n_read, a.n_skipped) for a in tile_report(spark, f"{scratch}/archive", asked).collect()}
    n = tiled.select("gx", "band").distinct().count()
    assert report[3] == (n, 0) and report[4] == (0, n) and report[1][0] < n and report[2][0] >= 1


def test_running_counts_take_in_late_and_repeated_passages(spark, scratch):
    r = random.Random(2)
    rows = [(f"h{i}", f"0{r.randrange(3)}", r.randrange(4 * 3600), r.choice(["a", "b", "c", None])) for i in range(200)]
    schema = "hit_id string, camera_id string, t bigint, vehicle_id string"
    arrivals = [rows[:120], rows[100:] + rows[:5], []]
    for part in arrivals:
        spark.createDataFrame(part, schema).write.mode("append").parquet(f"{scratch}/hits")
        count_passages(spark.readStream.schema(schema).parquet(f"{scratch}/hits"), f"{scratch}/flow").awaitTermination()
    want = defaultdict(list)
    for _, camera, t, vehicle in rows:
        want[camera, t - t % 3600].append(vehicle)
    got = {(a.camera_id, a.hour_start): (a.n_passages, a.n_vehicles) for a in hourly_flow(spark, f"{scratch}/flow").collect()}
    assert got == {k: (len(v), len(set(v) - {None})) for k, v in want.items()}
