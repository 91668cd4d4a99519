"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.session import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """``node``, ``root``: every node of ``edges`` (``a``, ``b``) that is not
    the smallest of its component, with that smallest node.

    Alternating star contraction: all larger neighbours of a node are linked
    to its smallest neighbour, then all smaller ones.  Edges never multiply,
    and the number of rounds grows with the logarithm of a component's size.
    """
    a, b = F.col("a"), F.col("b")
    cur = cut_lineage(edges.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    before = None
    while True:
        both = cur.unionByName(cur.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.min(F.least(a, b)).alias("m"))
        large = both.join(least, "a").filter(b > a).select(b.alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.when(b == F.col("m"), a).otherwise(b).alias("a"), F.col("m").alias("b"))
        cur = cut_lineage(small.filter(a != b).distinct())
        now = cur.agg(F.count(a), F.bit_xor(F.xxhash64(a, b))).first()
        if now == before:
            return cur.select(a.alias("node"), b.alias("root"))
        before = now
