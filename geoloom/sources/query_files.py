"""Query files: rectangles, space-time windows, OD pairs and road lists.

Query files arrive as text lines (``line_id, file, line``).  Each parser
splits on white space, keeps lines whose fields all parse and names the
fields; bad or empty lines are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.session import read_table


def _fields(lines: DataFrame, file: str) -> DataFrame:
    sel = lines.filter(F.col("file") == file)
    return sel.withColumn("f", F.split(F.trim(F.col("line")), r"\s+"))


def _num(i: int, t: str = "double"):
    return F.expr(f"try_cast(f[{i}] AS {t})")


def st_windows(lines: DataFrame) -> DataFrame:
    """Space-time windows ``xmin ymin xmax ymax t0 t1`` as
    ``window_id, xmin, ymin, xmax, ymax, t0, t1``."""
    f = _fields(lines, "st_windows")
    out = f.filter(F.size("f") == 6).select(
        F.col("line_id").alias("window_id"),
        _num(0).alias("xmin"), _num(1).alias("ymin"), _num(2).alias("xmax"), _num(3).alias("ymax"),
        _num(4, "bigint").alias("t0"), _num(5, "bigint").alias("t1"),
    )
    return out.dropna()


def rectangles(lines: DataFrame, file: str = "ranges", order: str = "xyxy") -> DataFrame:
    """Query rectangles as ``query_id, xmin, ymin, xmax, ymax``.

    ``order='xyxy'`` reads ``xmin ymin xmax ymax``; ``order='xxyy'`` reads
    ``xmin xmax ymin ymax`` (the POI window files).
    """
    f = _fields(lines, file).filter(F.size("f") == 4)
    if order == "xyxy":
        cols = [_num(0).alias("xmin"), _num(1).alias("ymin"), _num(2).alias("xmax"), _num(3).alias("ymax")]
    elif order == "xxyy":
        cols = [_num(0).alias("xmin"), _num(2).alias("ymin"), _num(1).alias("xmax"), _num(3).alias("ymax")]
    else:
        raise ValueError(f"unknown field order {order!r}")
    return f.select(F.col("line_id").alias("query_id"), *cols).dropna()


def od_pairs(lines: DataFrame) -> DataFrame:
    """``ORIGIN->DESTINATION`` lines as ``query_id, origin, destination``."""
    sel = lines.filter(F.col("file") == "od")
    m = F.regexp_extract(F.col("line"), r"^\s*(\d+)\s*->\s*(\d+)\s*$", 1)
    n = F.regexp_extract(F.col("line"), r"^\s*(\d+)\s*->\s*(\d+)\s*$", 2)
    out = sel.select(F.col("line_id").alias("query_id"),
                     F.when(m != "", m).cast("long").alias("origin"),
                     F.when(n != "", n).cast("long").alias("destination"))
    return out.dropna()


def road_keys(lines: DataFrame) -> DataFrame:
    """``FROM-TO`` lines as ``query_id, src, dst``."""
    sel = lines.filter(F.col("file") == "roads")
    pat = r"^\s*(\d+)\s*-\s*(\d+)\s*$"
    a = F.regexp_extract(F.col("line"), pat, 1)
    b = F.regexp_extract(F.col("line"), pat, 2)
    out = sel.select(F.col("line_id").alias("query_id"),
                     F.when(a != "", a).cast("long").alias("src"), F.when(b != "", b).cast("long").alias("dst"))
    return out.dropna()


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "query_lines")
