"""Jobs over stored standard-format trajectories.

Every job starts from :func:`geoloom.sources.standard.trajectories`: one
packed row per trajectory ``(entity_id, trip_start, pts)``, deduplicated and
validated.  Per-trajectory work stays inside the row; only the final
features are aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions.geo import DAY_S, HOUR_S, MONTH_START
from geoloom.functions.planar import segment_meets_rect_sql
from geoloom.functions.wkt import point_wkt
from geoloom.operators import trajectory as tr
from geoloom.operators.clip import clip_piece_sql, clip_to_boxes, visits
from geoloom.operators.grid import CITY_GRID, cells_met_by_polyline, segments_sql, slot_range, with_micro_points
from geoloom.operators.joins import join_boxes
from geoloom.sources.query_files import load_lines, st_windows
from geoloom.session import read_table
from geoloom.sources.standard import explode_points, load_trajectories, trajectory_quarantine

KEYS = ["entity_id", "trip_start"]
HOURS_IN_MONTH = 720
DAYS_IN_MONTH = 30


def standard_trajectory_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per kept point of every kept trajectory, ``seq`` from 0."""
    return explode_points(load_trajectories(spark, data_dir))


def trajectories_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trajectory point as a standard point event with WKT shape."""
    pts = explode_points(load_trajectories(spark, data_dir))
    return pts.select(*KEYS, "seq", point_wkt(F.col("lon"), F.col("lat")).alias("shape"), "t_start", "t_end", "v")


def trajectory_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path-based and end-to-end average speed per trajectory (m/s)."""
    sp = tr.with_speeds(load_trajectories(spark, data_dir))
    return sp.select(*KEYS, "length_m", "duration_s", "avg_speed", "od_speed")


def interval_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance, time step and speed between consecutive points."""
    return tr.interval_speeds(load_trajectories(spark, data_dir))


def trip_od_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last point of each trajectory with their times."""
    return tr.od_points(load_trajectories(spark, data_dir))


def trajectory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point count, extent, time span and their centres per trajectory."""
    return tr.summaries(load_trajectories(spark, data_dir))


def sharp_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turns sharper than 60 degrees, 0 left and 1 right."""
    return tr.sharp_turns(load_trajectories(spark, data_dir), 60.0)


def stay_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places where a trajectory stays within 200 m for at least 5 minutes."""
    return tr.stay_points(load_trajectories(spark, data_dir), 200.0, 300)


def _span(packed: DataFrame) -> DataFrame:
    return packed.withColumns({"span_start": F.expr("pts[0].t_start"),
                               "span_end": F.expr("pts[size(pts) - 1].t_end")})


def _hours(spark: SparkSession) -> DataFrame:
    return spark.range(HOURS_IN_MONTH).select(F.col("id").cast("int").alias("hour"))


def trip_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trajectories active in each hour of the month, zeros included."""
    p = _span(load_trajectories(spark, data_dir))
    hours = p.select(F.explode(slot_range(F.col("span_start"), F.col("span_end"), MONTH_START, HOUR_S,
                                          HOURS_IN_MONTH)).alias("hour"))
    counts = hours.groupBy("hour").agg(F.count(F.lit(1)).alias("n_trips"))
    out = _hours(spark).join(counts, "hour", "left")
    return out.select("hour", (F.col("hour").cast("long") * HOUR_S + MONTH_START).alias("slot_start"),
                      F.coalesce("n_trips", F.lit(0)).cast("long").alias("n_trips"))


def slot_mean_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean average speed of the trajectories active in each hour."""
    p = _span(tr.with_speeds(load_trajectories(spark, data_dir)))
    rows = p.select("avg_speed", F.explode(slot_range(F.col("span_start"), F.col("span_end"), MONTH_START, HOUR_S,
                                                      HOURS_IN_MONTH)).alias("hour"))
    agg = rows.groupBy("hour").agg(F.count(F.lit(1)).alias("n_trips"), F.avg("avg_speed").alias("mean_speed_ms"))
    out = _hours(spark).join(agg, "hour", "left")
    return out.select("hour", F.coalesce("n_trips", F.lit(0)).cast("long").alias("n_trips"), "mean_speed_ms")


def region_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """In, stay and out step counts per 0.02 degree cell."""
    return tr.transitions(load_trajectories(spark, data_dir), 20000)


def raster_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """In, stay and out step counts per 0.02 degree cell and hour."""
    out = tr.transitions(load_trajectories(spark, data_dir), 20000, hour_origin=MONTH_START)
    return out.select("gx", "gy", "hour", "kind", "n")


def region_mean_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city cell: trajectories whose path touches it and the mean of
    their average speeds."""
    sp = with_micro_points(tr.with_speeds(load_trajectories(spark, data_dir)))
    rows = sp.select("avg_speed", F.explode(cells_met_by_polyline(CITY_GRID)).alias("c"))
    agg = rows.groupBy(F.col("c.cx").alias("cx"), F.col("c.cy").alias("cy")).agg(
        F.count(F.lit(1)).alias("n_trips"), F.avg("avg_speed").alias("mean_speed_ms"))
    out = CITY_GRID.cells(spark).join(agg, ["cx", "cy"], "left")
    return out.select("cx", "cy", F.coalesce("n_trips", F.lit(0)).cast("long").alias("n_trips"), "mean_speed_ms")


def raster_mean_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city cell and day: trajectories lying wholly in both, with the
    mean of their average speeds."""
    g = CITY_GRID
    sp = _span(tr.with_speeds(load_trajectories(spark, data_dir)))
    mx = F.expr("transform(pts, p -> round(p.lon * 1000000D))")
    my = F.expr("transform(pts, p -> round(p.lat * 1000000D))")
    b = sp.withColumns({"x0": F.array_min(mx), "x1": F.array_max(mx), "y0": F.array_min(my), "y1": F.array_max(my)})

    def containing(lo, hi, origin, w, n):
        first = F.greatest(F.lit(0), (F.ceil((hi - origin) / F.lit(float(w))) - 1).cast("int"))
        last = F.least(F.lit(n - 1), F.floor((lo - origin) / F.lit(float(w))).cast("int"))
        return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))

    rows = b.select(
        "avg_speed",
        containing(F.col("x0"), F.col("x1"), g.x0, g.w, g.nx).alias("cxs"),
        containing(F.col("y0"), F.col("y1"), g.y0, g.w, g.ny).alias("cys"),
        containing(F.col("span_start"), F.col("span_end"), MONTH_START, DAY_S, DAYS_IN_MONTH).alias("ds"),
    )
    rows = rows.withColumn("cx", F.explode("cxs")).withColumn("cy", F.explode("cys")).withColumn("day", F.explode("ds"))
    agg = rows.groupBy("cx", "cy", "day").agg(F.count(F.lit(1)).alias("n_trips"),
                                              F.avg("avg_speed").alias("mean_speed_ms"))
    return agg.select(F.col("cx").cast("int"), F.col("cy").cast("int"), F.col("day").cast("int"),
                      F.col("n_trips").cast("long"), "mean_speed_ms")


def region_mean_speed_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city cell: the mean speed of trajectory parts clipped to it."""
    g = CITY_GRID
    packed = load_trajectories(spark, data_dir)
    cand = g.candidates_sql(
        "round(least(pts[i].lon, pts[i + 1].lon) * 1000000D)", "round(least(pts[i].lat, pts[i + 1].lat) * 1000000D)",
        "round(greatest(pts[i].lon, pts[i + 1].lon) * 1000000D)", "round(greatest(pts[i].lat, pts[i + 1].lat) * 1000000D)")
    rx0, ry0, rx1, ry1 = g.rect_sql("c")
    piece = clip_piece_sql("pts[i]", "pts[i + 1]", (rx0, ry0, rx1, ry1))
    pieces = F.expr(
        f"flatten(transform(sequence(0, size(pts) - 2), i -> filter(transform({cand}, c -> named_struct("
        f"'cx', c.cx, 'cy', c.cy, 'p', {piece})), z -> z.p.ok)))")
    rows = packed.select(*KEYS, F.explode(pieces).alias("z")).select(
        *KEYS, F.col("z.cx").alias("cx"), F.col("z.cy").alias("cy"), F.col("z.p.len_m").alias("len_m"),
        (F.col("z.p.t_out") - F.col("z.p.t_in")).alias("dur"))
    parts = rows.groupBy(*KEYS, "cx", "cy").agg(F.sum("len_m").alias("len_m"), F.sum("dur").alias("dur"))
    parts = parts.withColumn("speed", F.when(F.col("dur") != 0, F.col("len_m") / F.col("dur")))
    agg = parts.groupBy("cx", "cy").agg(F.count("speed").alias("n_parts"), F.avg("speed").alias("mean_speed_ms"))
    out = g.cells(spark).join(agg, ["cx", "cy"], "left")
    return out.select("cx", "cy", F.coalesce("n_parts", F.lit(0)).cast("long").alias("n_parts"), "mean_speed_ms")


def _windows(spark: SparkSession, data_dir: str) -> DataFrame:
    w = st_windows(load_lines(spark, data_dir))
    return w.withColumns({
        "wx0": F.round(F.col("xmin") * 1e6).cast("long"), "wy0": F.round(F.col("ymin") * 1e6).cast("long"),
        "wx1": F.round(F.col("xmax") * 1e6).cast("long"), "wy1": F.round(F.col("ymax") * 1e6).cast("long"),
    })


def _window_candidates(spark: SparkSession, data_dir: str, all_times: bool = False) -> DataFrame:
    """Trajectory-window pairs whose bounding boxes and spans overlap.

    With ``all_times`` the span reaches from the earliest to the latest time of
    any point, else from the first point to the last.
    """
    packed = load_trajectories(spark, data_dir)
    lons = F.expr("transform(pts, p -> p.lon)")
    lats = F.expr("transform(pts, p -> p.lat)")
    p = packed.withColumns({
        "bx0": F.array_min(lons), "bx1": F.array_max(lons), "by0": F.array_min(lats), "by1": F.array_max(lats),
        "s0": F.expr("array_min(transform(pts, p -> p.t_start))" if all_times else "try_element_at(pts, 1).t_start"),
        "s1": F.expr("array_max(transform(pts, p -> p.t_end))" if all_times else "try_element_at(pts, -1).t_end"),
    })
    w = _windows(spark, data_dir)
    cond = ((F.col("bx0") <= F.col("xmax")) & (F.col("bx1") >= F.col("xmin"))
            & (F.col("by0") <= F.col("ymax")) & (F.col("by1") >= F.col("ymin"))
            & (F.col("s0") <= F.col("t1")) & (F.col("s1") >= F.col("t0")))
    return join_boxes(p, w, ("bx0", "by0", "bx1", "by1"), ("xmin", "ymin", "xmax", "ymax"), cond)


def trajectory_range_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole trajectories touching each window's rectangle during its period."""
    c = with_micro_points(_window_candidates(spark, data_dir))
    touch = segment_meets_rect_sql("s.a.x", "s.a.y", "s.b.x", "s.b.y", "wx0", "wy0", "wx1", "wy1")
    hit = F.expr(f"exists({segments_sql('_mu')}, s -> {touch})")
    return c.filter(hit).select("window_id", *KEYS, F.size("pts").cast("long").alias("n_points"))


def trip_trim_to_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of trajectories clipped to each window in space and time."""
    c = _window_candidates(spark, data_dir, all_times=True)
    keys = ["window_id", *KEYS]
    pieces = clip_to_boxes(c, keys, ("wx0", "wy0", "wx1", "wy1"), ("t0", "t1"))
    v = visits(pieces, keys)
    return v.select(*keys, "visit", F.col("t_in").cast("double"), F.col("t_out").cast("double"), "length_m")


def rejected_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and whole trajectories that the ingest drops, each with the reason."""
    return trajectory_quarantine(read_table(spark, data_dir, "std_trajectories"))
