"""Jobs from stored tables to clean soundings, grids and map layers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.series import chunk_of, running_count
from keelson.operators import depth as D
from keelson.operators import maps as M
from keelson.operators import soundings as SD
from keelson.operators import surface as G
from keelson.operators.map_points import points_of_maps
from keelson.operators.progress import cells_around
from keelson.session import prepare, stored
from keelson.sources.tables import table

SELECT_AS_OF = dt.datetime(2024, 6, 30, 23, 59, 59)
RECENT_AS_OF = dt.datetime(2024, 6, 30, 0, 0, 0)
FRAME_STEP_S = 30


def nav(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return table(spark, data_dir, "nav_track")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return table(spark, data_dir, "map_requests")


def clean_soundings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate-kept soundings of the stored track (one full run)."""
    verdicts, _ = D.clean_depth(nav(spark, data_dir))
    return D.kept_soundings(verdicts)


def merged(spark: SparkSession, data_dir: str) -> DataFrame:
    return SD.merge_soundings(clean_soundings(spark, data_dir), table(spark, data_dir, "chart_soundings"))


def merge_soundings(spark: SparkSession, data_dir: str) -> DataFrame:
    return merged(spark, data_dir).select(*SD.SOUNDING_COLUMNS)


def select_source(spark: SparkSession, data_dir: str) -> DataFrame:
    m = merged(spark, data_dir)
    parts = [
        SD.select_source(m, w, SELECT_AS_OF).select(
            F.lit(w).alias("which"), "source", "sounding_id", "depth_m"
        )
        for w in ("chart", "vessel", "both")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def grid_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return SD.grid_average(merged(spark, data_dir))


def flag_recent_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = SD.grid_average(merged(spark, data_dir))
    return SD.flag_recent_cells(grid, RECENT_AS_OF).select("iy", "ix", "depth_m", "recent", "color")


def track_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return SD.track_coverage(clean_soundings(spark, data_dir))


def stable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return SD.stable_cells(nav(spark, data_dir))


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.position_as_of(requests(spark, data_dir), nav(spark, data_dir))


def position_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions(spark, data_dir).select("map_id", "rec_id", "ts", "lat", "lng", "depth_m", "fallback")


def boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.resolve_boxes(requests(spark, data_dir), positions(spark, data_dir))


def points_in_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.points_in_view(boxes(spark, data_dir), merged(spark, data_dir))


def filter_region_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.filter_region_period(requests(spark, data_dir), nav(spark, data_dir))


def decimate_to_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    b = boxes(spark, data_dir).select("map_id", "south", "north", "west", "east")
    inside = M.points_in_boxes(merged(spark, data_dir).select("source", "sounding_id", "lat", "lng"), b)
    return M.decimate_to_budget(inside, maps=b)


def depth_map_boxes(box: DataFrame, soundings: DataFrame) -> DataFrame:
    """Boxes of the gridded-depth requests, each with the time up to which it shows soundings."""
    latest = soundings.agg(F.max("ts").alias("_latest"))
    return (
        box.where(F.col("param") == "")
        .crossJoin(latest)
        .select(
            "map_id", "south", "north", "west", "east",
            F.coalesce("end_ts", "_latest").alias("as_of"),
        )
    )


def map_survey_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct position sounded inside each gridded-depth map's box up to its end time."""
    soundings = merged(spark, data_dir)
    first = soundings.where("ts is not null").groupBy("lat", "lng").agg(F.min("ts").alias("first_ts"))
    inside = M.points_in_boxes(first, depth_map_boxes(boxes(spark, data_dir), soundings)).where("first_ts <= as_of")
    return inside.select("map_id", *(F.round(c, 5).cast("decimal(8,5)").alias(c) for c in ("lat", "lng"))).distinct()


def depth_map_grid(req: DataFrame, box: DataFrame, soundings: DataFrame) -> DataFrame:
    """Per gridded-depth request: the cells of soundings in its box up to its as-of time."""
    chosen = depth_map_boxes(box, soundings)
    inside = M.points_in_boxes(
        soundings.select("ts", "lat", "lng", "depth_m"), chosen
    ).where(F.col("ts").isNull() | (F.col("ts") <= F.col("as_of")))
    cells = inside.groupBy(
        "map_id",
        "as_of",
        SD.cell_id(F.col("lat")).alias("iy"),
        SD.cell_id(F.col("lng")).alias("ix"),
    ).agg(
        F.count("*").alias("n"),
        F.sum("depth_m").alias("_sum"),
        F.max("ts").alias("max_ts"),
    )
    mean = F.col("_sum").cast("double") / F.col("n")
    recent = F.coalesce(F.col("max_ts") > F.col("as_of") - F.expr("INTERVAL 24 HOURS"), F.lit(False))
    return cells.select(
        "map_id",
        SD.cell_centre(F.col("iy")).alias("lat"),
        SD.cell_centre(F.col("ix")).alias("lng"),
        "n",
        F.when(mean < 0, F.lit(0.0)).otherwise(mean).alias("mean_depth_m"),
        "max_ts",
        recent.alias("recent"),
    )


def depth_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gridded-depth maps: cell means with recency flags, per request."""
    return depth_map_grid(requests(spark, data_dir), boxes(spark, data_dir), merged(spark, data_dir))


def parameter_points(req: DataFrame, box: DataFrame, nav_df: DataFrame, max_points: int = M.TRACK_POINTS) -> DataFrame:
    """Per parameter request: lag-corrected, validated values at positions inside its box and period.

    The points are kept in the work folder: layers read them several times.
    """
    chosen = box.where(F.col("param") != "").select(
        "map_id", "vessel_id", "south", "north", "west", "east", "start_ts", "end_ts", "lag_s"
    )
    valued, places = M.evaluate_parameters(nav_df, req.where(F.col("param") != ""))
    track = valued.select("vessel_id", "ts", "rec_id", "lat", "lng", "_values")
    return points_of_maps(track, chosen.join(F.broadcast(places), "map_id"), M.VALUE_CEILING, max_points)


def parameter_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return parameter_points(requests(spark, data_dir), boxes(spark, data_dir), nav(spark, data_dir))


def map_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.map_extent(parameter_map(spark, data_dir))


def bin_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.bin_points(parameter_map(spark, data_dir), 300, 200)


def contour_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    ext = M.map_extent(parameter_map(spark, data_dir))
    req = requests(spark, data_dir)
    ranges = ext.join(req.select("map_id", "zmin", "zmax"), "map_id")
    return G.contour_levels(ranges, n=15)


def classify_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    bins = M.bin_points(parameter_map(spark, data_dir), 300, 200)
    raster = bins.select("map_id", "ix", "iy", F.col("mean_value").alias("z"))
    return G.classify_surface(raster, requests(spark, data_dir)).drop("z")


def project_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = parameter_map(spark, data_dir)
    ext = M.map_extent(pts)
    return G.project_layers(
        ext,
        requests(spark, data_dir),
        pts,
        positions(spark, data_dir),
        table(spark, data_dir, "poi_marks"),
    )


def survey_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 30 s of a gridded-depth request's period: ship position and cells known so far."""
    req = requests(spark, data_dir).where(
        (F.col("param") == "") & F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()
    )
    frames = req.select(
        "map_id", "vessel_id", "mode", "south", "north", "west", "east",
        F.explode(
            F.sequence("start_ts", "end_ts", F.expr(f"INTERVAL {FRAME_STEP_S} SECONDS"))
        ).alias("frame_ts"),
    )
    pos = M.position_as_of(frames, nav(spark, data_dir), at="frame_ts", fallback=False, keys=("map_id", "frame_ts"))
    located = frames.join(pos.select("map_id", "frame_ts", "rec_id", "lat", "lng"), ["map_id", "frame_ts"], "left")
    rel = F.col("mode") == "Rel"
    clat = F.col("lat").cast("double")
    clng = F.col("lng").cast("double")
    framed = stored(located.select(
        "map_id",
        "frame_ts",
        "lat",
        "lng",
        F.when(rel, F.col("rec_id")).otherwise(0).alias("_box"),
        F.when(rel, clat + F.coalesce("south", F.lit(-M.DEFAULT_HALF_LAT))).otherwise(F.col("south")).alias("south"),
        F.when(rel, clat + F.coalesce("north", F.lit(M.DEFAULT_HALF_LAT))).otherwise(F.col("north")).alias("north"),
        F.when(rel, clng + F.coalesce("west", F.lit(-M.DEFAULT_HALF_LNG))).otherwise(F.col("west")).alias("west"),
        F.when(rel, clng + F.coalesce("east", F.lit(M.DEFAULT_HALF_LNG))).otherwise(F.col("east")).alias("east"),
    ), "frames")
    resolved = framed.where("south is not null and north is not null and west is not null and east is not null")
    known = merged(spark, data_dir).where(F.col("depth_m").isNotNull()).select("ts", "lat", "lng")
    known = stored(known, "soundings")
    # A box that several frames share stands still: the ship lies idle, or the request is absolute.
    still = resolved.groupBy("map_id", "_box").agg(F.count("*").alias("_n")).where("_n > 1").drop("_n")
    still = stored(still, "still-frames")
    counted = _cells_in_fixed_boxes(resolved.join(still, ["map_id", "_box"], "left_semi"), known).unionByName(
        cells_around(resolved.join(still, ["map_id", "_box"], "left_anti"), known)
    )
    boxed = F.col("south").isNotNull() & F.col("north").isNotNull() & F.col("west").isNotNull() & F.col("east").isNotNull()
    n_cells = F.when(boxed, F.coalesce("n_cells", F.lit(0))).alias("n_cells")
    return framed.join(counted, ["map_id", "frame_ts"], "left").select("map_id", "frame_ts", "lat", "lng", n_cells)


def _cells_in_fixed_boxes(frames: DataFrame, soundings: DataFrame) -> DataFrame:
    """Cells known by each frame, for boxes that several frames share: a running count of first soundings."""
    boxes = frames.select("map_id", "_box", "south", "north", "west", "east").distinct()
    never = F.lit(-(1 << 62))
    cells = M.points_in_boxes(soundings, boxes).groupBy(
        "map_id", "_box", SD.cell_id(F.col("lat")).alias("iy"), SD.cell_id(F.col("lng")).alias("ix")
    ).agg(F.min(F.coalesce(F.unix_micros("ts"), never)).alias("_t"))
    events = cells.select("map_id", "_box", F.lit(None).cast("timestamp").alias("frame_ts"), "_t", F.lit(True).alias("_cell")).unionByName(
        frames.select("map_id", "_box", "frame_ts", F.unix_micros("frame_ts").alias("_t"), F.lit(False).alias("_cell"))
    )
    # At equal times cells come before frames.
    ordered = events.withColumn("_o", F.struct("_t", (~F.col("_cell")).alias("k")))
    chunk = chunk_of(F.greatest(F.col("_t"), F.lit(0)), 86_400_000_000)
    counted = running_count(ordered, ["map_id", "_box"], "_o", "_cell", chunk, "n_cells")
    return counted.where(~F.col("_cell")).select("map_id", "frame_ts", "n_cells")


def binned(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.bin_points(parameter_map(spark, data_dir), 300, 200)


def triangulate_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delaunay mesh of each parameter map's binned points."""
    return G.triangulate_survey(binned(spark, data_dir))


def mesh(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Triangles of every parameter map's bins, and the extent of the bins."""
    bins = stored(binned(spark, data_dir), "map-bins")
    ext = bins.groupBy("map_id").agg(
        F.min("lng").alias("min_lng"), F.max("lng").alias("max_lng"),
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
    )
    return G.triangulate_survey(bins), ext


def surface(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.interpolate_surface(*mesh(spark, data_dir), 300, 200)


def interpolate_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    return surface(spark, data_dir)


def smooth_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.smooth_surface(G.surface_blocks(*mesh(spark, data_dir), 300, 200, margin=2), theta=1.0, radius=2)


def contour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    raster = stored(surface(spark, data_dir), "map-rasters")
    ranges = raster.groupBy("map_id").agg(F.min("z").alias("min_value"), F.max("z").alias("max_value")).join(
        requests(spark, data_dir).select("map_id", "zmin", "zmax"), "map_id"
    )
    return G.contour_segments(raster, G.level_steps(ranges, n=15))
