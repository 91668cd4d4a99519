"""Session helpers shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Inputs a job reads are Parquet files named after their table.
TABLE_SUFFIX = ".parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}{TABLE_SUFFIX}")


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables, which all executors reach.

    It lies in the session's ``spark.checkpoint.dir``.  Only a local session
    without one gets a fresh private folder; a cluster session without one is
    an error, since a machine-local folder would not survive the loss of that
    machine.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        d = spark.conf.get("spark.checkpoint.dir", None)
        if not d:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder for jobs of several steps")
            d = tempfile.mkdtemp(prefix="geoloom-checkpoint-")
        sc.setCheckpointDir(d)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with ``checkpoint()`` and return it.

    Iterative jobs (connected components, route search) call this between
    rounds so a lost executor recomputes one round, not the whole history.
    The result keeps the partitioning and the order of ``df``.
    """
    shared_folder(df.sparkSession)
    # Without a cache the checkpoint write would compute the plan a second
    # time; the cache is dropped once the files are written.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as compressed Parquet into the shared folder and read it.

    For large intermediate tables: the plan runs once, later steps read only
    the columns that they need, and a lost executor repeats nothing.  The
    driver then collects its garbage, so that Spark deletes the shuffle files
    of the finished step.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)
