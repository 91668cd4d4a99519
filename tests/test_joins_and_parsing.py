"""Range joins, numbering and list parsing on rows that are built here."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from geoloom.operators.joins import join_boxes
from geoloom.operators.sequence import sequence_within

BOX = "x0 double, y0 double, x1 double, y1 double"


def boxes(seed: int, n: int) -> list[tuple]:
    r = random.Random(seed)
    out = [(0, -180.0, -90.0, 180.0, 90.0), (1, 10.0, 44.0, 10.0, 44.0), (2, 10.0, 44.0, 10.005, 44.005), (3, None, None, None, None)]
    for i in range(4, n):
        x, y, size = r.uniform(9.9, 10.5), r.uniform(43.9, 44.4), r.choice([0, 0.001, 0.02, 0.3, 5])
        out.append((i, x, y, x + size * r.random(), y + size * r.random()))
    return out


def test_boxes_of_all_sizes_meet_once(spark):
    a, b = boxes(1, 80), boxes(2, 60)
    left = spark.createDataFrame(a, f"a int, {BOX}")
    right = spark.createDataFrame(b, "b int, u0 double, v0 double, u1 double, v1 double")
    meet = (F.col("x0") <= F.col("u1")) & (F.col("x1") >= F.col("u0")) & (F.col("y0") <= F.col("v1")) & (F.col("y1") >= F.col("v0"))
    got = join_boxes(left, right, ("x0", "y0", "x1", "y1"), ("u0", "v0", "u1", "v1"), meet)
    assert got.columns == left.columns + right.columns
    want = sorted((i, j) for i, *p in a for j, *q in b if None not in p + q
                  and p[0] <= q[2] and p[2] >= q[0] and p[1] <= q[3] and p[3] >= q[1])
    assert sorted((r.a, r.b) for r in got.collect()) == want


def test_numbers_follow_plain_order(spark):
    r = random.Random(5)
    rows = [("hot" if i % 3 else f"k{i % 11}", r.randrange(-10**5, 10**6), f"{i:05}") for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, t long, id string")
    for partitions in (1, 7):
        got = {x["id"]: x.seq for x in sequence_within(df.repartition(partitions), ["k"], "t", ["id"]).collect()}
        want, seen = {}, {}
        for k, _, i in sorted(rows):
            want[i] = seen[k] = seen.get(k, -1) + 1
        assert got == want
