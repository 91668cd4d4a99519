"""Nearest recent readings against a plain search over all of them."""

from __future__ import annotations

import math
import random

from geoloom.operators.exposure import in_blocks, nearest_recent

R = 6_371_008.8
POINT = "id int, lon double, lat double, t bigint, kind string"
READING = "kind string, lon double, lat double, t bigint, value double"


def metres(a, b):
    (x1, y1), (x2, y2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * R * math.asin(math.sqrt(h))


def plain(points, readings, age):
    for i, lon, lat, t, kind in points:
        fit = [(metres((lon, lat), (x, y)), -at, -v) for k, x, y, at, v in readings if k == kind and t - age < at <= t]
        yield i, kind, -min(fit)[2] if fit else None


def check(spark, points, readings):
    got = nearest_recent(spark.createDataFrame(points, POINT), spark.createDataFrame(readings, READING), 3600)
    assert sorted((r.id, r.kind, r.value) for r in got.collect()) == sorted(plain(points, readings, 3600))


def test_matches_a_plain_search_with_crowded_and_far_off_stations(spark):
    r = random.Random(3)
    stations = [(r.gauss(10.1, 0.02), r.gauss(44.1, 0.02)) for _ in range(60)] + [(10.39, 44.29), (25.0, 60.0)]
    readings = [(k, *r.choice(stations), r.randrange(20_000), float(r.randrange(99))) for k in "ab" for _ in range(400)]
    points = [(i, r.uniform(10, 10.4), r.uniform(44, 44.3), r.randrange(25_000), k) for i in range(150) for k in "ab"]
    check(spark, points, readings + readings[:50])


def test_age_limits_ties_and_kinds_without_readings(spark):
    readings = [("a", 10.0, 44.0, 0, 1.0), ("a", 10.0, 44.0, 3600, 5.0), ("a", 10.0, 44.0, 3600, 7.0), ("a", 10.2, 44.0, 7199, 9.0)]
    points = [(1, 10.0, 44.0, 3599, "a"), (2, 10.0, 44.0, 3600, "a"), (3, 10.01, 44.0, 7200, "a"), (4, 10.0, 44.0, 10_799, "a"),
              (5, 10.0, 44.0, 3600, "b")]
    check(spark, points, readings)


def test_readings_are_copied_to_few_blocks(spark):
    # One reading per cell of a grid of 40 x 40.
    readings = spark.range(1600).selectExpr("10 + (id % 40 + 0.5) / 100 AS _x", "44 + (floor(id / 40) + 0.5) / 100 AS _y")
    assert 1600 < in_blocks(readings, 0.01).count() <= 2.5 * 1600
