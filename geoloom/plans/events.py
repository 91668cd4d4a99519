"""Jobs over stored standard-format events: ingest, flows per cell, day
and space-time cell, roll-ups, range selection and layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions.geo import DAY_S, MONTH_START
from geoloom.operators import layout
from geoloom.operators.grid import CITY_GRID, cells_met_by_geometry, geometry_meets_rect, slot_range
from geoloom.operators.joins import join_boxes, join_reference
from geoloom.sources.osm import load_areas
from geoloom.sources.query_files import load_lines, st_windows
from geoloom.session import read_table
from geoloom.sources.standard import EVENT_COLUMNS, EVENT_IDENTITY, event_quarantine, load_events, load_trajectories

DAYS_IN_MONTH = 30


def standard_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid standard events with bounds and times, repeated rows kept."""
    return load_events(spark, data_dir).select(*EVENT_COLUMNS)


def _days(spark: SparkSession) -> DataFrame:
    return spark.range(DAYS_IN_MONTH).select(F.col("id").cast("int").alias("day"))


def event_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per closed day of the month, zeros included."""
    ev = load_events(spark, data_dir)
    days = ev.select(F.explode(slot_range(F.col("t_start"), F.col("t_end"), MONTH_START, DAY_S,
                                          DAYS_IN_MONTH)).alias("day"))
    counts = days.groupBy("day").agg(F.count(F.lit(1)).alias("n_events"))
    out = _days(spark).join(counts, "day", "left")
    return out.select("day", (F.col("day").cast("long") * DAY_S + MONTH_START).alias("slot_start"),
                      F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"))


def event_grid_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per city cell, counted in every cell their geometry meets."""
    ev = load_events(spark, data_dir)
    cells = ev.select(F.explode(cells_met_by_geometry(CITY_GRID)).alias("c"))
    counts = cells.groupBy(F.col("c.cx").alias("cx"), F.col("c.cy").alias("cy")).agg(
        F.count(F.lit(1)).alias("n_events"))
    out = CITY_GRID.cells(spark).join(counts, ["cx", "cy"], "left")
    return out.select("cx", "cy", F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"))


def _raster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = load_events(spark, data_dir)
    rows = ev.select(
        F.explode(cells_met_by_geometry(CITY_GRID)).alias("c"),
        slot_range(F.col("t_start"), F.col("t_end"), MONTH_START, DAY_S, DAYS_IN_MONTH).alias("days"),
    ).select("c", F.explode("days").alias("day"))
    return rows.groupBy(F.col("c.cx").alias("cx"), F.col("c.cy").alias("cy"), "day").agg(
        F.count(F.lit(1)).alias("n_events"))


def event_raster_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per city cell and day, all 9,000 cells with zeros."""
    counts = _raster_counts(spark, data_dir)
    raster = CITY_GRID.cells(spark).withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(DAYS_IN_MONTH - 1))))
    out = raster.join(counts, ["cx", "cy", "day"], "left")
    return out.select("cx", "cy", F.col("day").cast("int"), F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"))


def raster_to_series_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cell-day counts merged over space: one sum per day."""
    raster = event_raster_flow(spark, data_dir)
    return raster.groupBy("day").agg(F.sum("n_events").cast("long").alias("n_cell_events"))


def _cell_span(lo_col: str, hi_col: str, origin: int, n: int, scale: float = 1e6):
    """City cells whose closed range meets ``[lo, hi]`` (degrees, or
    micro-degrees with ``scale=1``)."""
    w = float(CITY_GRID.w)
    lo = F.greatest(F.lit(0), (F.ceil((F.round(F.col(lo_col) * scale) - origin) / w) - 1).cast("int"))
    hi = F.least(F.lit(n - 1), F.floor((F.round(F.col(hi_col) * scale) - origin) / w).cast("int"))
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))


def cell_area_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """City cells whose interior overlaps a postal area's interior.

    An edge through the open cell, or the cell centre strictly inside the
    polygon, means a positive-area overlap; cells that only touch an area
    are not merged into it.
    """
    g = CITY_GRID
    areas = load_areas(spark, data_dir)
    idx = areas.withColumn("cx", F.explode(_cell_span("xmin", "xmax", g.x0, g.nx))).withColumn(
        "cy", F.explode(_cell_span("ymin", "ymax", g.y0, g.ny)))
    # Polygon vertices in micro-degrees (6-decimal input is exact there).
    mu = ("transform(poly, p -> transform(p, r -> transform(r, v -> named_struct("
          "'x', round(v.x * 1000000D), 'y', round(v.y * 1000000D)))))")
    idx = idx.withColumn("mp", F.expr(mu))
    x0 = f"({g.x0}D + {g.w}D * cx)"
    y0 = f"({g.y0}D + {g.w}D * cy)"
    x1 = f"({g.x0}D + {g.w}D * (cx + 1))"
    y1 = f"({g.y0}D + {g.w}D * (cy + 1))"

    def open_hit(a: str, b: str) -> str:
        def bound(p: str, d: str, lo: str, hi: str):
            u1, u2 = f"(({lo}) - {p}) / ({d})", f"(({hi}) - {p}) / ({d})"
            return (f"if({d} = 0, -1D, least({u1}, {u2}))", f"if({d} = 0, 2D, greatest({u1}, {u2}))",
                    f"({d} != 0 OR ({p} > {lo} AND {p} < {hi}))")
        ex, lx, okx = bound(f"{a}.x", f"({b}.x - {a}.x)", x0, x1)
        ey, ly, oky = bound(f"{a}.y", f"({b}.y - {a}.y)", y0, y1)
        return f"({okx} AND {oky} AND greatest(0D, {ex}, {ey}) < least(1D, {lx}, {ly}))"

    through = (f"exists(mp, p -> exists(p, r -> exists(sequence(0, size(r) - 2), i -> "
               f"{open_hit('r[i]', 'r[i + 1]')})))")
    cxm, cym = f"(({x0} + {x1}) / 2)", f"(({y0} + {y1}) / 2)"

    def odd(r: str, ii: str, acc: str) -> str:
        ay, by, ax, bx = f"{r}[{ii}].y", f"{r}[{ii} + 1].y", f"{r}[{ii}].x", f"{r}[{ii} + 1].x"
        cr = f"(({bx} - {ax}) * ({cym} - {ay}) - ({by} - {ay}) * ({cxm} - {ax}))"
        return (f"(aggregate(sequence(0, size({r}) - 2), 0, ({acc}, {ii}) -> {acc} + "
                f"if((({ay} > {cym}) != ({by} > {cym})) AND if({by} > {ay}, {cr} > 0, {cr} < 0), 1, 0)) % 2 = 1)")

    centre = f"exists(mp, p -> {odd('p[0]', 'i', 'acc')} AND NOT exists(slice(p, 2, size(p)), h -> {odd('h', 'j', 'acc2')}))"
    hit = idx.filter(F.expr(f"{through} OR {centre}"))
    return hit.select("area_id", "area_version", F.col("cx").cast("int"), F.col("cy").cast("int"))


def raster_to_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cell-day counts merged into postal areas: per area and day, the
    sum over cells overlapping the area, zeros included."""
    counts = _raster_counts(spark, data_dir)
    mapping = cell_area_overlaps(spark, data_dir)
    sums = mapping.join(counts, ["cx", "cy"]).groupBy("area_id", "area_version", "day").agg(
        F.sum("n_events").alias("n_events"))
    areas = load_areas(spark, data_dir).select("area_id", "area_version")
    keys = areas.withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(DAYS_IN_MONTH - 1))))
    out = keys.join(sums, ["area_id", "area_version", "day"], "left")
    return out.select("area_id", "area_version", F.col("day").cast("int"),
                      F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"))


WINDOW_BOX = ("xmin", "ymin", "xmax", "ymax")


def _micro_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    w = st_windows(load_lines(spark, data_dir))
    return w.withColumns({
        "wx0": F.round(F.col("xmin") * 1e6).cast("long"), "wy0": F.round(F.col("ymin") * 1e6).cast("long"),
        "wx1": F.round(F.col("xmax") * 1e6).cast("long"), "wy1": F.round(F.col("ymax") * 1e6).cast("long"),
    }).select("window_id", "wx0", "wy0", "wx1", "wy1", "t0", "t1", *WINDOW_BOX)


def spatial_range_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window, the event rows whose geometry meets its rectangle and
    whose duration meets its period (repeated rows each time)."""
    ev = load_events(spark, data_dir).withColumns({
        "ex0": F.round(F.col("xmin") * 1e6), "ey0": F.round(F.col("ymin") * 1e6),
        "ex1": F.round(F.col("xmax") * 1e6), "ey1": F.round(F.col("ymax") * 1e6),
    })
    w = _micro_windows(spark, data_dir)
    cond = ((F.col("ex0") <= F.col("wx1")) & (F.col("ex1") >= F.col("wx0"))
            & (F.col("ey0") <= F.col("wy1")) & (F.col("ey1") >= F.col("wy0"))
            & (F.col("t_start") <= F.col("t1")) & (F.col("t_end") >= F.col("t0")))
    ev = ev.withColumnsRenamed({"xmin": "bx0", "ymin": "by0", "xmax": "bx1", "ymax": "by1"})
    c = join_boxes(ev, w, ("bx0", "by0", "bx1", "by1"), WINDOW_BOX, cond)
    hit = c.filter(geometry_meets_rect("geom", "wx0", "wy0", "wx1", "wy1"))
    return hit.select("window_id", "entity_id", "kind", "t_start", "t_end", "v")


def cell_members_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window, the distinct events held by city cells meeting its
    rectangle, whose duration meets its period."""
    g = CITY_GRID
    ev = load_events(spark, data_dir)
    cells = ev.select(*EVENT_COLUMNS, *EVENT_IDENTITY, F.explode(cells_met_by_geometry(g)).alias("c"))
    cells = cells.withColumns({"cx": F.col("c.cx"), "cy": F.col("c.cy")}).drop("c")
    w = _micro_windows(spark, data_dir)
    wc = w.withColumn("cx", F.explode(_cell_span("wx0", "wx1", g.x0, g.nx, 1.0))).withColumn(
        "cy", F.explode(_cell_span("wy0", "wy1", g.y0, g.ny, 1.0)))
    j = join_reference(cells, wc.select("window_id", "cx", "cy", "t0", "t1"), ["cx", "cy"])
    j = j.filter((F.col("t_start") <= F.col("t1")) & (F.col("t_end") >= F.col("t0")))
    out = j.dropDuplicates(["window_id", *EVENT_IDENTITY])
    return out.select("window_id", *EVENT_COLUMNS)


def series_members_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window period, the distinct events held by daily slots that meet
    it (slots are half-open UTC days; space is ignored)."""
    ev = load_events(spark, data_dir)
    last = DAYS_IN_MONTH - 1

    def day(c: str):
        return F.floor((F.col(c) - MONTH_START) / F.lit(float(DAY_S))).cast("int")

    e = ev.withColumns({"k0": F.greatest(F.lit(0), day("t_start")), "k1": F.least(F.lit(last), day("t_end"))})
    e = e.filter(F.col("k0") <= F.col("k1"))
    w = st_windows(load_lines(spark, data_dir)).select(
        "window_id", F.greatest(F.lit(0), day("t0")).alias("w0"), F.least(F.lit(last), day("t1")).alias("w1"))
    w = w.filter(F.col("w0") <= F.col("w1"))
    e = e.withColumn("day", F.explode(F.sequence("k0", "k1")))
    w = w.select("window_id", F.explode(F.sequence("w0", "w1")).alias("day"))
    j = join_reference(e, w, "day")
    return j.dropDuplicates(["window_id", *EVENT_IDENTITY]).select("window_id", *EVENT_COLUMNS)


# Partitions of the even (hash) layout.
HASH_PARTITIONS = 16


def hash_layout_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance of spreading events over 16 partitions by hashing their id."""
    ev = load_events(spark, data_dir)
    return layout.size_balance(layout.hash_tiles(ev, "entity_id", HASH_PARTITIONS), "tile", HASH_PARTITIONS)


# Levels of the recursive-median layout (2 ** levels tiles).
KDB_LEVELS = 4


def kdb_layout_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive-median tiles of events (box centres, start times) and of
    trajectory points (all points, real times): per tile its size and
    bounds, with the layout's balance and overlap on every row."""
    ev = load_events(spark, data_dir).select(
        ((F.col("xmin") + F.col("xmax")) / 2).alias("lon"), ((F.col("ymin") + F.col("ymax")) / 2).alias("lat"),
        F.col("t_start").alias("t"), F.lit("events").alias("source"))
    tp = load_trajectories(spark, data_dir).select(F.explode("pts").alias("p")).select(
        "p.lon", "p.lat", F.col("p.t_start").alias("t"), F.lit("trajectories").alias("source"))
    outs = []
    for pts in (ev, tp):
        tiled = layout.kdb_tiles(pts, KDB_LEVELS)
        b = layout.tile_bounds(tiled, ["source", "tile"])
        q = layout.layout_quality(b)
        # The one-row quality table is attached to every tile row.
        outs.append(b.withColumn("_one", F.lit(1)).join(q.withColumn("_one", F.lit(1)), "_one").drop("_one"))
    return outs[0].unionByName(outs[1]).withColumn("tile", F.col("tile").cast("long"))


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events that the ingest rejects, each with the reason."""
    return event_quarantine(read_table(spark, data_dir, "std_events"))
