"""Whole jobs that write tables: ingest, incremental updates, exports and snapshots.

Every job writes under a folder it is given; the query forms below run a job
into a fresh folder under the session's checkpoint root and read the result
back, so what they return is what a consumer of the table would see.
"""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import depth as D
from keelson.operators import maps as M
from keelson.operators import sensors
from keelson.operators import sentences as S
from keelson.operators import soundings as SD
from keelson.operators import surface as G
from keelson.operators import wind as W
from keelson.operators.track import TRACK_MEASURES, assemble_track
from keelson.plans import mapping as P
from keelson.plans.ingest import raw_lines
from keelson.session import checkpoint_root, stored, work_dir
from keelson.sources import files, store
from keelson.sources.tables import table

SPLIT = dt.datetime(2024, 1, 1)
SNAPSHOT_VERSIONS = ("2024-01-01", "2024-07-01")


def _run_stamp() -> str:
    """A run label that sorts in run order; state tables keep one partition per run."""
    return f"{time.time_ns():020d}"


# ---------------------------------------------------------------- sentence logs

def frame_log(raw: DataFrame, quarantine: str) -> DataFrame:
    """Frame every raw line; rejected ones are also written to ``quarantine`` with their reason."""
    S.rejected(raw).write.parquet(quarantine)
    return S.frame_sentences(raw)


def frame_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line accepted or rejected with a reason; rejected lines are kept in a table of their own."""
    return frame_log(raw_lines(spark, data_dir), os.path.join(work_dir(spark, "framed"), "quarantine"))


def ingest_nav_log(raw: DataFrame, out: str) -> DataFrame:
    """Raw nav and capture lines to the track table under ``out``; rejects quarantined.

    Writes ``out/quarantine`` (rejected lines with reasons, one partition per run)
    and appends new ``(vessel_id, ts)`` rows to ``out/track``.
    """
    nav_raw = raw.where(F.col("feed").isin("nav", "capture"))
    # Framed once, written to the checkpoint folder, read by both outputs.
    checkpoint_root(raw.sparkSession)
    framed = S.frame_sentences(nav_raw, keep_line=True).checkpoint()
    rejected = framed.where(F.col("reject_reason").isNotNull()).drop("sentence_id", "fields")
    rejected.withColumn("run", F.lit(_run_stamp())).write.mode("append").partitionBy("run").parquet(
        os.path.join(out, "quarantine")
    )
    rows = assemble_track(framed.where(F.col("reject_reason").isNull()).drop("line"))
    store.append_new(rows, os.path.join(out, "track"), ["vessel_id", "ts"], "seq")
    return store.read_keyed(raw.sparkSession, os.path.join(out, "track"))


def nav_log_to_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nav ingest twice into a fresh folder (the second run appends nothing)."""
    out = work_dir(spark, "nav-track")
    raw = raw_lines(spark, data_dir)
    ingest_nav_log(raw, out)
    result = ingest_nav_log(raw, out)
    return result.select("vessel_id", "ts", *TRACK_MEASURES)


def _seconds_job(rows: DataFrame, out: str, value_cols: list[str]) -> DataFrame:
    spark = rows.sparkSession
    store.append_new(rows.withColumn("_arrival", F.lit(0)), os.path.join(out, "seconds"), ["vessel_id", "ts"], "_arrival")
    table_rows = store.read_keyed(spark, os.path.join(out, "seconds"))
    current = table_rows.groupBy("vessel_id").agg(
        F.max_by(F.struct("ts", *value_cols), "ts").alias("_c")
    ).select("vessel_id", "_c.*")
    current.withColumn("run", F.lit(_run_stamp())).write.mode("append").partitionBy("run").parquet(
        os.path.join(out, "current")
    )
    return table_rows


def heading_log_to_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gyro lines to the per-second heading table, plus the current heading per vessel."""
    out = work_dir(spark, "heading")
    rows = sensors.heading_mean(sensors.heading_samples(S.accepted(raw_lines(spark, data_dir)), "gyro"))
    return _seconds_job(rows, out, ["n", "heading_deg"]).select("vessel_id", "ts", "n", "heading_deg")


def wind_log_to_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anemometer lines to the per-second wind table, plus the current wind per vessel."""
    out = work_dir(spark, "wind")
    rows = sensors.wind_vector_mean(sensors.wind_samples(S.accepted(raw_lines(spark, data_dir)), "wind"))
    return _seconds_job(rows, out, ["n", "angle_deg", "speed_kn"]).select(
        "vessel_id", "ts", "n", "angle_deg", "speed_kn"
    )


# ---------------------------------------------------------------- true wind

def update_true_wind(aligned: DataFrame, target: str) -> int:
    """Write true wind for aligned seconds the target lacks a non-NULL speed for.

    Seconds stored without a speed are filled once it can be computed; returns
    the number of seconds added.
    """
    spark = aligned.sparkSession
    if store._exists(spark, target):
        stored = spark.read.parquet(target)
        pending = W.pending_seconds(aligned, stored)
        unknown = stored.where(F.col("speed_kn").isNull()).select("vessel_id", "ts")
        known = W.true_wind(pending).where(F.col("speed_kn").isNotNull()).dropDuplicates(["vessel_id", "ts"])
        filled = known.join(unknown, ["vessel_id", "ts"], "left_semi").withColumn("_arrival", F.lit(0)).checkpoint()
        if not filled.isEmpty():
            store.replace_rows(filled, target, ["vessel_id", "ts"])
    else:
        pending = aligned
    rows = W.true_wind(pending).withColumn("_arrival", F.lit(0))
    return store.append_new(rows, target, ["vessel_id", "ts"], "_arrival")


def true_wind_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """True wind written incrementally: a second run adds nothing."""
    target = os.path.join(work_dir(spark, "true-wind"), "true_wind")
    aligned = W.align_sensors(
        table(spark, data_dir, "wind_seconds"),
        table(spark, data_dir, "gyro_seconds"),
        table(spark, data_dir, "nav_track"),
    )
    update_true_wind(aligned, target)
    update_true_wind(aligned, target)
    return spark.read.parquet(target).select("vessel_id", "ts", "dir_deg", "speed_kn")


# ---------------------------------------------------------------- clean soundings

def update_soundings(nav: DataFrame, out: str) -> int:
    """Gate the stored seconds newer than the gate's high-water mark and append kept rows.

    ``out/gate_state`` holds one partition per run with, per vessel, the
    gate's exit state and the last second it walked; a run continues from
    the latest, so any split of the time range
    gives the rows of one full run.  Kept rows go to ``out/soundings``.
    """
    spark = nav.sparkSession
    state_path = os.path.join(out, "gate_state")
    initial = None
    rows = nav
    if store._exists(spark, state_path):
        runs = spark.read.parquet(state_path)
        last_run = runs.agg(F.max("run")).first()[0]
        initial = runs.where(F.col("run") == last_run).drop("run")
        rows = nav.join(initial.select("vessel_id", "last_ts"), "vessel_id", "left").where(
            F.col("last_ts").isNull() | (F.col("ts") > F.col("last_ts"))
        ).drop("last_ts")
    verdicts, exits = D.clean_depth(rows, initial_state=initial)
    kept = D.kept_soundings(verdicts).withColumn("_arrival", F.lit(0))
    n = store.append_new(kept, os.path.join(out, "soundings"), ["vessel_id", "ts"], "_arrival")
    walked = verdicts.groupBy("vessel_id").agg(F.max("ts").alias("last_ts"))
    new_state = exits.join(walked, "vessel_id")
    if initial is not None:
        new_state = new_state.unionByName(
            initial.join(new_state.select("vessel_id"), "vessel_id", "left_anti")
        )
    new_state.withColumn("run", F.lit(_run_stamp())).write.mode("append").partitionBy("run").parquet(state_path)
    return n


def clean_soundings_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean soundings built in two runs split at the start of 2024, read back."""
    out = work_dir(spark, "soundings")
    nav = table(spark, data_dir, "nav_track")
    split = F.lit(SPLIT).cast("timestamp")
    update_soundings(nav.where(F.col("ts") < split), out)
    update_soundings(nav, out)
    return spark.read.parquet(os.path.join(out, "soundings")).select("vessel_id", "ts", "lat", "lng", "depth_m")


# ---------------------------------------------------------------- archives and exports

def archive_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive raw lines by receive day (twice: a rewrite replaces its days) and read back."""
    path = os.path.join(work_dir(spark, "raw-archive"), "raw")
    raw = raw_lines(spark, data_dir)
    files.write_raw_archive(raw, path)
    files.write_raw_archive(raw, path)
    return files.read_raw_archive(spark, path).select("seq", "vessel_id", "feed", "recv_ts", "line", "day")


def scale_soundings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soundings stored as scaled integers and read back."""
    path = os.path.join(work_dir(spark, "scaled"), "scaled")
    SD.scale_soundings(P.merged(spark, data_dir)).write.parquet(path)
    return SD.unscale_soundings(spark.read.parquet(path))


def _coloured(grid: DataFrame) -> DataFrame:
    """Depth-map cells as their text export lists them."""
    color = F.when(F.col("recent"), SD.RECENT_COLOR).otherwise(SD.OLD_COLOR)
    return grid.select("map_id", "lat", "lng", F.col("mean_depth_m").alias("depth"), color.alias("color"))


def export_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-map grids written as text per map and read back."""
    path = os.path.join(work_dir(spark, "grids"), "grid")
    files.export_delimited(_coloured(P.depth_map(spark, data_dir)), path)
    return files.read_delimited(spark, path).select("map_id", "lat", "lng", "depth", "color")


def publish_depth_maps(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Write each depth map's grid, the track coverage inside its box and the ship position.

    Returns the grid rows of all maps.
    """
    checkpoint_root(spark)
    boxes = P.boxes(spark, data_dir).checkpoint()
    clean = P.clean_soundings(spark, data_dir).checkpoint()
    merged = SD.merge_soundings(clean, table(spark, data_dir, "chart_soundings"))
    grid = P.depth_map_grid(P.requests(spark, data_dir), boxes, merged)
    grid = stored(grid, "depth-cells")
    files.export_delimited(_coloured(grid), os.path.join(out, "grid"))
    chosen = boxes.where(F.col("param") == "").select("map_id", "south", "north", "west", "east")
    cover = SD.track_coverage(clean).drop("vessel_id").distinct()
    files.write_map_csv(M.points_in_boxes(cover, chosen).select("map_id", "lat", "lng"), os.path.join(out, "track"))
    ships = P.positions(spark, data_dir).join(chosen.select("map_id"), "map_id")
    files.write_map_csv(ships.select("map_id", "ts", "lat", "lng", "depth_m"), os.path.join(out, "position"))
    return grid


def depth_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gridded-depth request published as files; returns the cells of all maps."""
    return publish_depth_maps(spark, data_dir, work_dir(spark, "depth-maps"))


def publish_parameter_maps(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Write each parameter map's points and extent as JSON; returns the points of all maps."""
    pts = P.parameter_map(spark, data_dir)
    files.export_points_json(pts, M.map_extent(pts), out)
    return pts


def parameter_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parameter request published as files; returns the points of all maps."""
    return publish_parameter_maps(spark, data_dir, work_dir(spark, "parameter-maps"))


def export_points_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameter-map points (at most 20,000 per map) as JSON documents, read back."""
    path = work_dir(spark, "points-json")
    pts = P.parameter_map(spark, data_dir)
    files.export_points_json(M.even_sample(pts, ["map_id"], M.JSON_POINTS).drop("rank"), M.map_extent(pts), path)
    return files.read_points_json(spark, path)


def export_track_kml(spark: SparkSession, data_dir: str) -> DataFrame:
    """One KML document per map with its time-ordered track and overlay box."""
    path = os.path.join(work_dir(spark, "kml"), "kml")
    pts = P.parameter_map(spark, data_dir)
    docs = files.kml_documents(pts, M.map_extent(pts))
    files.write_kml(docs, path)
    return docs.select("map_id", "n_points", "coordinates", "north", "south", "east", "west")


def publish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated depth-grid versions published in date order (the last twice), all read back."""
    root = work_dir(spark, "snapshots")
    m = P.merged(spark, data_dir)
    checkpoint_root(spark)
    m = m.checkpoint()
    for v in SNAPSHOT_VERSIONS + SNAPSHOT_VERSIONS[-1:]:
        cut = dt.datetime.fromisoformat(v)
        grid = SD.grid_average(m.where(SD.before(cut))).select("iy", "ix", "n", "mean_depth_m", "max_ts")
        store.publish_snapshot(grid, root, v)
    return store.read_versions(spark, root).select("version", "iy", "ix", "n", "mean_depth_m", "max_ts")


def maintain_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored grid made from rows before 2024, then merged with later rows (twice, ignored)."""
    path = work_dir(spark, "grid-store")
    m = P.merged(spark, data_dir)
    checkpoint_root(spark)
    m = m.checkpoint()
    early = m.where(SD.before(SPLIT))
    late = m.where(~SD.before(SPLIT))
    store.maintain_grid(early, path, "before-2024")
    store.maintain_grid(late, path, "from-2024")
    store.maintain_grid(late, path, "from-2024")
    return store.read_grid(spark, path)


# ---------------------------------------------------------------- contour maps

def publish_depth_contours(grid: DataFrame, requests: DataFrame, out: str) -> DataFrame:
    """Depth-map cells (``map_id, lng, lat, mean_depth_m``) to an interpolated surface per map.

    Cells far from their map's mean are left out.  Writes ``out/contours`` and
    ``out/classes``, one folder per map each, and returns the 300 by 300 nodes
    of every map whose cells span a triangle; nodes outside the cells' hull
    have no depth.
    """
    cells = grid.select("map_id", F.col("lng").cast("double").alias("lng"), F.col("lat").cast("double").alias("lat"),
                        F.col("mean_depth_m").alias("value"))
    pts = stored(D.trim_outliers(cells, ["map_id"], "value"), "depth-points")
    mesh = G.triangulate_survey(pts.withColumnRenamed("value", "mean_value"))
    extent = M.map_extent(pts).join(mesh.select("map_id").distinct(), "map_id", "left_semi")
    blocks = stored(G.surface_blocks(mesh, extent, 300, 300, margin=1), "depth-rasters")
    raster = G.block_nodes(blocks)
    steps = G.level_steps(extent.join(requests.select("map_id", "zmin", "zmax"), "map_id"))
    files.by_map(G.contour_segments(blocks, steps)).write.partitionBy("map_id").parquet(os.path.join(out, "contours"))
    surface = raster.where(F.col("z").isNotNull()).select("map_id", "ix", "iy", "z")
    files.by_map(G.classify_surface(surface, requests).drop("z")).write.partitionBy("map_id").parquet(os.path.join(out, "classes"))
    return raster.select("map_id", "ix", "iy", "lng", "lat", F.col("z").alias("depth_m"))


def depth_contour_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gridded-depth request drawn as a depth surface with contour lines and colour classes."""
    out = work_dir(spark, "depth-contours")
    return publish_depth_contours(P.depth_map(spark, data_dir), P.requests(spark, data_dir), out)


def fixed_depth_contours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gridded-depth request as a depth chart with contour lines at the same fixed depths on every chart."""
    surface = depth_contour_map(spark, data_dir).withColumnRenamed("depth_m", "z")
    path = os.path.join(work_dir(spark, "depth-charts"), "contours")
    files.by_map(G.chart_contours(surface)).write.partitionBy("map_id").parquet(path)
    return spark.read.parquet(path).select(
        F.col("map_id").cast("long"), "level_m", "ix", "iy", "part", "tier", "lng1", "lat1", "lng2", "lat2"
    )


def publish_contour_maps(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Map requests to image layers: classed raster, contour lines and projected overlays.

    Parameter maps are drawn from their points, depth maps from their grid cells.

    Writes ``out/raster``, ``out/contours`` and ``out/overlays``, one folder per
    map each, and returns how many rows each map's layers hold.
    """
    req = P.requests(spark, data_dir)
    cells = P.depth_map(spark, data_dir).select("map_id", F.col("max_ts").alias("ts"), "lat", "lng", F.col("mean_depth_m").alias("value"))
    pts = P.parameter_map(spark, data_dir).unionByName(stored(cells, "depth-cells"))
    bins = stored(M.bin_points(pts, 300, 200), "map-bins")
    ext = M.map_extent(pts)
    blocks = stored(G.surface_blocks(
        G.triangulate_survey(bins),
        bins.groupBy("map_id").agg(
            F.min("lng").alias("min_lng"), F.max("lng").alias("max_lng"),
            F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        ),
        300,
        200,
        margin=1,
    ), "map-rasters")
    raster = G.block_nodes(blocks)
    surface = raster.where(F.col("z").isNotNull())
    ranges = ext.join(req.select("map_id", "zmin", "zmax"), "map_id")
    contours = G.contour_segments(blocks, G.level_steps(ranges, n=15))
    overlays = G.project_layers(ext, req, pts.where(F.col("ts").isNotNull()), P.positions(spark, data_dir), table(spark, data_dir, "poi_marks"))
    layers = {
        "raster": G.classify_surface(surface, req),
        "contours": contours,
        "overlays": overlays,
    }
    counts = None
    for name, df in layers.items():
        files.by_map(df).write.partitionBy("map_id").parquet(os.path.join(out, name))
        c = spark.read.parquet(os.path.join(out, name)).groupBy("map_id").agg(F.count("*").alias("n_rows"))
        c = c.withColumn("layer", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    return counts.select("map_id", "layer", "n_rows")


def contour_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every map request with data published as image layers; rows per map and layer."""
    return publish_contour_maps(spark, data_dir, work_dir(spark, "contour-maps"))
