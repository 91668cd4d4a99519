"""Search-index exports: person sightings and vehicle camera passages.

Exported hits carry a ``_source`` struct of nullable strings.  Two kinds
share the table: sightings (``_index`` starting with ``sighting``) and
vehicle passages (``_index`` starting with ``vehicle``).  The readers here
turn each kind into a clean point-event table and keep the rejected hits,
with a reason, in a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geoloom.functions.geo import in_city
from geoloom.operators.joins import join_reference
from geoloom.session import TABLE_SUFFIX, read_table

# Passage time text: 10 digits are epoch seconds, 13 digits epoch
# milliseconds, or a UTC date-time 'YYYY-MM-DD HH:MM:SS'.
SECONDS_PATTERN = r"^[0-9]{10}$"
MILLIS_PATTERN = r"^[0-9]{13}$"
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# White space around values, and numbers as the export writes them.
BLANKS = " \t\n\x0b\x0c\r"
NUMBER_PATTERN = r"^[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?$"
WHOLE_PATTERN = r"^[-+]?[0-9]+$"
# Vehicle ids the cameras emit when the plate could not be read.
UNKNOWN_VEHICLE = "UNKNOWN"


def read_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported hits.

    ``_source`` holds field names that differ only in case, which Parquet
    keeps apart but Spark's default case-insensitive resolution rejects, so
    the session resolves names by exact case from here on.
    """
    spark.conf.set("spark.sql.caseSensitive", "true")
    return read_table(spark, data_dir, "search_hits")


def source_fields(hits: DataFrame) -> DataFrame:
    """Flatten ``_source`` into top-level columns with case-distinct names.

    The export may hold two fields whose names differ only in case
    (``timestamp1`` and ``timeStamp1``); Spark resolves names without case by
    default, so the struct is re-typed by position with unique names first.
    """
    st = hits.schema["_source"].dataType
    assert isinstance(st, StructType)
    seen: dict[str, int] = {}
    names = []
    for f in st.fields:
        key = f.name.lower()
        n = seen.get(key, 0)
        seen[key] = n + 1
        names.append(f.name if n == 0 else f"{f.name}__{n}")
    ddl = ",".join(f"`{n}`:{f.dataType.simpleString()}" for n, f in zip(names, st.fields))
    typed = hits.select("_id", "_index", F.col("_source").cast(f"struct<{ddl}>").alias("s"))
    out = typed.select("_id", "_index", *[F.col("s").getField(n).alias(n) for n in names])
    # Expose the alternative spelling of the passage time under one stable name.
    alt = [n for n, f in zip(names, st.fields) if f.name == "timeStamp1"]
    if alt and alt[0] != "timeStamp1":
        out = out.withColumnRenamed(alt[0], "timeStamp1_alt")
    elif alt:
        out = out.withColumnRenamed("timeStamp1", "timeStamp1_alt")
    return out


def _sighting_rows(hits: DataFrame) -> DataFrame:
    src = source_fields(hits.filter(F.col("_index").startswith("sighting")))
    trimmed = lambda c: F.btrim(F.col(c), F.lit(BLANKS))
    # A cast alone would also take texts such as 44.1d.
    number = lambda c, pattern, kind: F.when(trimmed(c).rlike(pattern), trimmed(c).try_cast(kind))
    return src.select(
        F.col("_id").alias("hit_id"),
        trimmed("zjhm").alias("person_id"),
        number("dqjd", NUMBER_PATTERN, "double").alias("lon"),
        number("dqwd", NUMBER_PATTERN, "double").alias("lat"),
        number("gxsj", WHOLE_PATTERN, "bigint").alias("t"),
        "zjhm", "dqwd", "dqjd", "gxsj",
    )


def _sighting_reason() -> Column:
    finite = lambda c: F.coalesce(F.abs(F.col(c)) < float("inf"), F.lit(False))  # NaN is above infinity
    return (
        F.when(F.coalesce("person_id", F.lit("")) == "", "person").when(~finite("lat"), "latitude")
        .when(~finite("lon"), "longitude").when(F.col("t").isNull(), "time").when(~in_city("lon", "lat"), "outside"))


def sightings(hits: DataFrame) -> DataFrame:
    """Clean sightings ``(hit_id, person_id, lon, lat, t)``, one row per hit id.

    A hit is kept when person id, latitude, longitude and epoch-second time
    all parse, the id is non-empty and the point is on the map.  Hits that
    repeat an ``_id`` are copies and count once.
    """
    rows = _sighting_rows(hits)
    rows = rows.filter(_sighting_reason().isNull()).dropDuplicates(["hit_id"])
    return rows.select("hit_id", "person_id", "lon", "lat", "t")


def sighting_quarantine(hits: DataFrame) -> DataFrame:
    """Rejected sightings, one row per hit id, with their raw values and the
    first failing rule as ``reason``: ``person``, ``latitude``, ``longitude``,
    ``time`` or ``outside``."""
    rows = _sighting_rows(hits).withColumn("reason", _sighting_reason()).filter(F.col("reason").isNotNull())
    return rows.dropDuplicates(["hit_id"]).select("hit_id", "reason", "zjhm", "dqwd", "dqjd", "gxsj")


def passage_time(text: Column) -> Column:
    """Epoch seconds from a passage time in any of the three export forms."""
    s = F.trim(text)
    return (
        F.when(s.rlike(SECONDS_PATTERN), s.cast("long"))
        .when(s.rlike(MILLIS_PATTERN), F.floor(s.cast("long") / 1000).cast("long"))
        .when(
            s.rlike(DATETIME_PATTERN),
            F.unix_seconds(F.try_to_timestamp(F.concat(s, F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm:ss XXX"))),
        )
    )


def _passage_rows(hits: DataFrame) -> DataFrame:
    src = source_fields(hits.filter(F.col("_index").startswith("vehicle")))
    return src.select(
        F.col("_id").alias("hit_id"),
        F.trim(F.col("vehicleId")).alias("vehicle_id"),
        passage_time(F.coalesce(F.col("timestamp1"), F.col("timeStamp1_alt"))).alias("t"),
        F.col("cameraId").alias("camera_id"),
        "vehicleType",
        "attribute1",
        "attribute2",
        "attribute3",
    )


def camera_positions(sites: DataFrame) -> DataFrame:
    """One position per camera: sites without position are ignored and a
    camera listed several times takes its smallest (lon, lat)."""
    return (
        sites.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
        .groupBy("cameraId")
        .agg(F.min(F.struct("lon", "lat")).alias("p"))
        .select(F.col("cameraId").alias("camera_id"), "p.lon", "p.lat")
    )


def _passage_reason(known: Column) -> Column:
    vid = F.col("vehicle_id")
    return (
        F.when(vid.isNull() | (vid == "") | (vid == UNKNOWN_VEHICLE), F.lit("no vehicle id"))
        .when(F.col("t").isNull(), F.lit("time does not parse"))
        .when(~known, F.lit("unknown camera"))
    )


def passages(hits: DataFrame, sites: DataFrame) -> DataFrame:
    """Clean vehicle passages ``(hit_id, vehicle_id, t, camera_id, lon, lat)``.

    The camera table is a city-sized reference, so it is broadcast when its
    row count is under the limit; one camera can hold a tenth of all hits,
    which a shuffle join would put in one task.
    """
    return located_passages(hits, sites).dropDuplicates(["hit_id"])


def located_passages(hits: DataFrame, sites: DataFrame) -> DataFrame:
    """Clean passages as in :func:`passages`, with repeats kept, so ``hits``
    may be a stream."""
    joined = join_reference(_passage_rows(hits), camera_positions(sites), "camera_id", "left")
    kept = joined.filter(_passage_reason(F.col("lon").isNotNull()).isNull())
    return kept.select("hit_id", "vehicle_id", "t", "camera_id", "lon", "lat")


def passage_quarantine(hits: DataFrame, sites: DataFrame) -> DataFrame:
    """Passages without vehicle, time or known camera, with a reason."""
    cams = camera_positions(sites)
    rows = join_reference(_passage_rows(hits), cams, "camera_id", "left")
    rows = rows.withColumn("reason", _passage_reason(F.col("lon").isNotNull()))
    return rows.filter(F.col("reason").isNotNull()).select("hit_id", "vehicle_id", "camera_id", "t", "reason")


def camera_passages(hits: DataFrame) -> DataFrame:
    """Passages with a time and a camera, known or not: ``hit_id, camera_id, t,
    vehicle_id``, null for a plate that was not read.  Repeats are kept, so
    ``hits`` may be a stream."""
    rows = _passage_rows(hits).filter(F.col("t").isNotNull() & (F.trim("camera_id") != ""))
    read = ~F.col("vehicle_id").isin("", UNKNOWN_VEHICLE)
    return rows.select("hit_id", "camera_id", "t", F.when(read, F.col("vehicle_id")).alias("vehicle_id"))


def stream_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported hits as a stream of the files that arrive."""
    # Spark streams a single file only if a pattern names it; the pattern also fits a folder.
    path = f"{data_dir.rstrip('/')}/search_hit[s]{TABLE_SUFFIX}"
    return spark.readStream.schema(read_search_hits(spark, data_dir).schema).parquet(path)


def passage_attributes(hits: DataFrame) -> DataFrame:
    """Vehicle passage hits, one per ``_id``, with their descriptive fields."""
    return _passage_rows(hits).dropDuplicates(["hit_id"])
