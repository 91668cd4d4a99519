"""The nearest target of points near, far from and all around the targets."""

from __future__ import annotations

import math
import random

from geoloom.operators.nearest import _search_tree, cell_of_one_target, nearest_target


def metres(lon1, lat1, lon2, lat2):
    x1, y1, x2, y2 = map(math.radians, (lon1, lat1, lon2, lat2))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(min(1.0, math.sqrt(h)))


def check(rows, points, targets, target):
    got = {r.k: (getattr(r, target), r.dist_m) for r in rows.collect()}
    assert len(got) == len(points)
    for k, lon, lat in points:
        dist = min(metres(lon, lat, x, y) for _, x, y in targets)
        best = min(i for i, x, y in targets if metres(lon, lat, x, y) <= dist + 1e-6)
        assert got[k][0] == best and abs(got[k][1] - dist) < 1e-3


def test_far_off_points_find_the_nearest_of_a_crowd(spark):
    r = random.Random(2)
    targets = [(i, round(r.gauss(10.2, 0.05), 5), round(r.gauss(44.1, 0.05), 5)) for i in range(500)]
    targets += [(1000 + i, x, y) for i, x, y in targets[:50]]
    points = [(i, r.uniform(10, 10.4), r.uniform(44, 44.3)) for i in range(50)]
    points += [(100, 14.0, 47.0), (101, -60.0, -20.0), (102, 10.2, 41.0), (103, -169.8, -44.0)]
    found = nearest_target(spark.createDataFrame(points, "k int, lon double, lat double"), ["k"],
                           spark.createDataFrame(targets, "id int, lon double, lat double"), "id")
    check(found, points, targets, "id")


def test_the_tree_of_cells_is_right_all_over_the_globe(spark):
    r = random.Random(4)
    anywhere = lambda n: [(i, r.uniform(-180, 180), math.degrees(math.asin(r.uniform(-1, 1)))) for i in range(n)]
    targets = anywhere(150) + [(200, 179.99, 10.0), (201, 180.0, -10.0), (202, 0.0, 90.0)]
    points = anywhere(150) + [(200, -179.99, 10.0), (201, -180.0, -10.0), (202, 50.0, 89.9), (203, 10.0, -90.0)]
    found = _search_tree(spark.createDataFrame(points, "k int, lon double, lat double"), ["k"],
                         spark.createDataFrame(targets, "_tid int, _tx double, _ty double"))
    check(found, points, targets, "_tid")


def test_a_crowd_of_targets_has_smaller_cells(spark):
    r = random.Random(4)
    crowd = spark.createDataFrame([(r.uniform(10, 10.1), r.uniform(44, 44.1)) for _ in range(4000)], "_tx double, _ty double")
    side = cell_of_one_target(crowd)
    fullest = crowd.selectExpr(f"floor(_tx / {side}) AS x", f"floor(_ty / {side}) AS y").groupBy("x", "y").count().agg({"count": "max"}).first()[0]
    assert fullest < 20
