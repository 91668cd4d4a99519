"""Operators checked against brute-force versions on small rows built here,
including odd rows: repeated points, equal times, limits met exactly."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoloom.functions.geo import COS_CITY_LAT, EARTH_RADIUS_M, METRES_PER_DEGREE, haversine_m
from geoloom.operators.companions import companion_pairs
from geoloom.operators.dbscan import dbscan, in_blocks
from geoloom.operators.nearest import nearest_target
from geoloom.operators.trajectory import _stay_runs, sharp_turns, stay_points


def hav(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, a)))


def sightings_rows(n=300, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        lon = 10.2 + rnd.uniform(0, 0.004)
        lat = 44.15 + rnd.uniform(0, 0.003)
        rows.append((f"h{i:04d}", f"p{rnd.randrange(12)}", lon, lat, 1740787200 + rnd.randrange(400)))
    # A repeated point under two hit ids, and a pair at exactly the time limit.
    rows.append(("h9000", "p1", rows[0][2], rows[0][3], rows[0][4]))
    rows.append(("h9001", "p99", rows[0][2], rows[0][3], rows[0][4] + 60))
    return rows


def test_haversine_matches_python(spark):
    rows = [(10.0, 44.0, 10.01, 44.02), (10.2, 44.1, 10.2, 44.1), (-70.0, -30.0, 120.0, 60.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_m("a", "b", "c", "d")).collect()]
    for g, r in zip(got, rows):
        assert g == pytest.approx(hav(*r), rel=1e-9, abs=1e-6)


def test_companion_pairs_equal_brute_force(spark):
    rows = sightings_rows()
    df = spark.createDataFrame(rows, "hit_id string, person_id string, lon double, lat double, t long")
    got = {(r.hit_a, r.hit_b) for r in companion_pairs(df, 100.0, 60).collect()}
    want = set()
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if a[1] != b[1] and abs(a[4] - b[4]) <= 60 and hav(a[2], a[3], b[2], b[3]) <= 100.0:
                want.add(tuple(sorted((a[0], b[0]))))
    assert want
    assert got == want


def brute_dbscan(rows, eps, min_pts):
    kx, ky = METRES_PER_DEGREE * COS_CITY_LAT, METRES_PER_DEGREE
    xy = np.array([(r[2] * kx, r[3] * ky) for r in rows])
    ids = [r[0] for r in rows]
    d = np.sqrt(((xy[:, None, :] - xy[None, :, :]) ** 2).sum(-1))
    nb = d <= eps
    core = nb.sum(1) >= min_pts
    label = {}
    for i in sorted(range(len(ids)), key=lambda k: ids[k]):
        if not core[i] or i in label:
            continue
        comp, stack = [], [i]
        label[i] = None
        while stack:
            j = stack.pop()
            comp.append(j)
            for k in np.nonzero(nb[j] & core)[0]:
                if k not in label:
                    label[k] = None
                    stack.append(k)
        lab = min(ids[j] for j in comp)
        for j in comp:
            label[j] = lab
    out = {ids[i]: (label[i], True) for i in label}
    for i in range(len(ids)):
        if not core[i]:
            labs = [label[k] for k in np.nonzero(nb[i] & core)[0]]
            if labs:
                out[ids[i]] = (min(labs), False)
    return out


def test_dbscan_equals_brute_force(spark):
    rows = sightings_rows(250, seed=5)
    df = spark.createDataFrame(rows, "hit_id string, person_id string, lon double, lat double, t long")
    got = {r.hit_id: (r.cluster, r.is_core) for r in dbscan(df, 25.0, 4).collect()}
    want = brute_dbscan(rows, 25.0, 4)
    assert want
    assert got == want


def test_dbscan_of_crowded_spots(spark):
    # Three spots of two metres with 20,000 points each, 49 m apart, and single points: a core, a border and a noise one.
    kx, ky = METRES_PER_DEGREE * COS_CITY_LAT, METRES_PER_DEGREE
    at = lambda x, y: (F.lit(10.1) + x / kx, F.lit(44.1) + y / ky)
    i = F.col("id")
    lon, lat = at((i % 3) * 51 + (i % 101) / 101 * 2, (i % 89) / 89 * 2)
    rows = spark.range(60_000).select(F.format_string("p%06d", "id").alias("hit_id"), lon.alias("lon"), lat.alias("lat"))
    odd = [("q1", -48.5, 0.0), ("q2", -90.0, 0.0), ("q3", 300.0, 0.0)]
    more = spark.createDataFrame([(k, 10.1 + x / kx, 44.1 + y / ky) for k, x, y in odd], "hit_id string, lon double, lat double")
    got = dbscan(rows.unionByName(more), 50.0, 5).groupBy("cluster", "is_core").count().collect()
    assert sorted((r.cluster, r.is_core, r["count"]) for r in got) == [("p000000", False, 1), ("p000000", True, 60_001)]


def test_dbscan_copies_points_to_few_blocks(spark):
    # A point every 10 metres, in cells of 35 metres.
    points = spark.range(40_000).selectExpr("id % 200 * 10D AS x", "floor(id / 200) * 10D AS y")
    assert 40_000 < in_blocks(points, 35.0, 50.0, ("x", "y", "x", "y")).count() < 2.5 * 40_000


def test_dbscan_links_crowds_only_where_points_are_near(spark):
    # Crowds that face each other with slanted sides: boxes and outermost points alone decide nothing.
    kx, ky = METRES_PER_DEGREE * COS_CITY_LAT, METRES_PER_DEGREE
    rows = []
    for c, gap in enumerate((49.0, 51.0)):
        for i in range(40):
            along = i * 0.6
            for side in (0, 1):
                x, y = c * 1000 + along + side * gap / 2**0.5, side * gap / 2**0.5 - along
                rows.append((f"c{c}s{side}i{i:02d}", "p", 10.1 + x / kx, 44.1 + y / ky, 0))
    df = spark.createDataFrame(rows, "hit_id string, person_id string, lon double, lat double, t long")
    got = {r.hit_id: (r.cluster, r.is_core) for r in dbscan(df, 50.0, 5).collect()}
    assert got == brute_dbscan(rows, 50.0, 5)
    assert len({c for c, _ in got.values()}) == 3


def packed(spark, tracks):
    schema = ("entity_id string, trip_start long, "
              "pts array<struct<lon:double,lat:double,t_start:long,t_end:long,v:double>>")
    rows = [(e, pts[0][2], [(x, y, t, t, None) for x, y, t in pts]) for e, pts in tracks]
    return spark.createDataFrame(rows, schema)


def test_sharp_turns_match_planar_angles(spark):
    # An L-shaped path (left turn), a reversal, a repeated point, a straight run.
    pts = [(10.0, 44.0, 0), (10.001, 44.0, 10), (10.001, 44.001, 20), (10.001, 44.001, 30),
           (10.002, 44.001, 40), (10.003, 44.001, 50), (10.002, 44.001, 60)]
    df = packed(spark, [("a", pts)])
    got = {(r.seq, r.direction) for r in sharp_turns(df, 60.0).collect()}
    kx = COS_CITY_LAT
    want = set()
    for i in range(1, len(pts) - 1):
        ax, ay = (pts[i][0] - pts[i - 1][0]) * kx, pts[i][1] - pts[i - 1][1]
        bx, by = (pts[i + 1][0] - pts[i][0]) * kx, pts[i + 1][1] - pts[i][1]
        if (ax == 0 and ay == 0) or (bx == 0 and by == 0):
            continue
        ang = math.degrees(math.atan2(ax * by - ay * bx, ax * bx + ay * by))
        if abs(ang) > 60:
            want.add((i, 0 if ang > 0 else 1))
    assert want
    # The projection's x scale does not change which turns pass 60 degrees here.
    assert {s for s, _ in got} == {s for s, _ in want}
    assert got == want


def test_stay_points_find_lingering_runs(spark):
    # Moves, then lingers 10 minutes within a few metres, then moves on.
    base = [(10.0 + 0.01 * i, 44.0, 60 * i) for i in range(3)]
    stay = [(10.03 + 0.00001 * k, 44.0, 180 + 120 * k) for k in range(6)]
    after = [(10.05 + 0.01 * i, 44.0, 900 + 60 * i) for i in range(3)]
    df = packed(spark, [("a", base + stay + after), ("b", base)])
    got = stay_points(df, 200.0, 300).collect()
    assert [(r.entity_id, r.first_seq, r.n_points, r.arrive, r.leave) for r in got] == [("a", 3, 6, 180, 780)]


def test_stay_points_of_repeated_keys_and_odd_paths(spark):
    path = [(10.0 + 0.0004 * k, 44.0, 100 * k) for k in range(12)]  # 32 m a step: stays of 7 points
    still = [(10.0, 44.0, 200 * k) for k in range(4)]
    df = packed(spark, [("a", path), ("a", path), (None, still), ("back", [(10.0, 44.0, 600), (10.0, 44.0, 0)]), ("date line", [(180.0, 0.0, 0), (-180.0, 0.0, 300)])])
    got = sorted(((r.entity_id, r.first_seq, r.n_points) for r in stay_points(df, 200.0, 300).collect()), key=str)
    assert got == sorted([("a", 0, 7), ("a", 7, 5), ("a", 0, 7), ("a", 7, 5), (None, 0, 4), ("date line", 0, 2)], key=str)


def test_stay_walk_calls_numpy_once_per_path_and_not_per_point(monkeypatch):
    calls = []
    counted = lambda f: lambda *a: calls.append(f) or f(*a)
    for name in ("radians", "cos", "sin"):
        monkeypatch.setattr(np, name, counted(getattr(np, name)))
    lon, lat, times = np.full(500, 10.0), np.linspace(44.0, 45.0, 500), np.arange(500) * 60
    assert list(_stay_runs(lon, lat, times, 1000.0, 240)) == [(i, i + 4) for i in range(0, 500, 5)]
    assert len(calls) < 10


def points_df(spark, n=2000, seed=1):
    rnd = random.Random(seed)
    rows = [(i, 10.0 + rnd.random() * 0.5, 44.0 + rnd.random() * 0.3) for i in range(n)]
    rows += [(n + k, 10.1, 44.1) for k in range(50)]  # one hot spot of repeated points
    return spark.createDataFrame(rows, "id long, lon double, lat double"), len(rows)


def test_neighbours_near_the_pole(spark):
    r = random.Random(5)
    rows = [(i, f"p{i}", 10 + r.random() * 0.05, 85 + r.random() * 0.005, 0) for i in range(150)]
    df = spark.createDataFrame(rows, "hit_id long, person_id string, lon double, lat double, t long")
    want = sorted((a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and hav(a[2], a[3], b[2], b[3]) <= 100)
    assert want and sorted((x.hit_a, x.hit_b) for x in companion_pairs(df, 100.0, 60).collect()) == want
    # The first target is north, in the next cell; the second is nearer, but two cells east.
    targets = spark.createDataFrame([(1, 10.0025, 85.0049), (2, 10.0101, 85.0025)], "poi long, lon double, lat double")
    point = spark.createDataFrame([(1, 10.0001, 85.0025)], "k long, lon double, lat double")
    assert [x.poi for x in nearest_target(point, ["k"], targets, "poi").collect()] == [2]
