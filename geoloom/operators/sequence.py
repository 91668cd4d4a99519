"""Numbering rows within groups without putting a hot group in one task.

``row_number()`` over a whole key sends all rows of that key to one task, so a
vehicle or person with a third of the table would be sorted by a single core.
Here rows are numbered within one period of their key, and the number of rows
in earlier periods is added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIOD_S = 86_400


def sequence_within(df: DataFrame, keys: Sequence[str], time: str, ties: Sequence[str], name: str = "seq") -> DataFrame:
    """Add ``name``: 0-based position of each row within its ``keys`` group in
    order of ``time`` (seconds), then of ``ties``, which decide between rows of
    the same time.  Keys and times are not null."""
    period = F.floor(F.col(time) / PERIOD_S)
    sizes = df.groupBy(*keys, period.alias("_period")).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*keys).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*keys, "_period", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*keys, "_period").orderBy(time, *ties)
    local = df.withColumn("_period", period).withColumn("_local", F.row_number().over(within) - 1)
    seq = (F.col("_start") + F.col("_local")).cast("int")
    return local.join(starts, [*keys, "_period"]).withColumn(name, seq).drop("_period", "_start", "_local")
