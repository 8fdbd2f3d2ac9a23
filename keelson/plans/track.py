"""Jobs over the stored navigation, heading, wind and compass tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import depth as D
from keelson.operators import maps as M
from keelson.operators import sonde as SO
from keelson.operators import summaries as SU
from keelson.operators import wind as W
from keelson.operators.sentences import repair_week_rollover as _repair
from keelson.operators.track import track_seconds
from keelson.session import prepare
from keelson.sources.tables import table


def nav(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return table(spark, data_dir, "nav_track")


def repair_week_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored track times moved forward 1024 weeks where dated before 2009."""
    rows = nav(spark, data_dir).select("rec_id", "vessel_id", "ts")
    return _repair(rows, "before_2009").select("rec_id", "vessel_id", "ts", "repaired")


def latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.latest_state(nav(spark, data_dir)).select(
        "vessel_id", "ts", "rec_id", "lat", "lng", "depth_m", "cog_true", "sog_kn"
    )


def localize_times(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = nav(spark, data_dir).select("rec_id", "ts")
    return SU.localize_times(rows, "America/Chicago").select("rec_id", "local_time", "utc_offset_min")


def time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = track_seconds(
        nav(spark, data_dir).select("rec_id", "vessel_id", "ts", "depth_m", "temp_c", "sog_kn")
    )
    return SU.time_rollup(rows)


def clean_depth_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    verdicts, _ = D.clean_depth(nav(spark, data_dir))
    return verdicts.select("vessel_id", "ts", "rec_id", "depth_m", "verdict")


def segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.segment_track(D.depth_points(nav(spark, data_dir)))


def segment_track(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments(spark, data_dir).select("vessel_id", "ts", "segment_no")


def depth_derivatives(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.depth_derivatives(segments(spark, data_dir))


def despike(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.despike(segments(spark, data_dir))


def thin_flat_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.thin_flat_runs(segments(spark, data_dir), min_step=0.4)


def sigma_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.sigma_trim(D.depth_points(nav(spark, data_dir)), k=10.0, passes=10)


def even_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = track_seconds(nav(spark, data_dir).select("rec_id", "vessel_id", "ts"))
    return M.even_sample(rows, ["vessel_id"], M.JSON_POINTS).select("vessel_id", "ts", "rank")


def lag_correct(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = track_seconds(nav(spark, data_dir).select("rec_id", "vessel_id", "ts", "lat", "lng", "temp_c"))
    positions = rows.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select(
        "vessel_id", "ts", "lat", "lng"
    )
    return M.lag_correct(positions, rows, 2, "temp_c").select("vessel_id", "ts", "lat", "lng", "value")


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The track scanned through a query: value as a number, time as UTC."""
    nav(spark, data_dir).createOrReplaceTempView("nav_track_scan")
    q = spark.sql("SELECT rec_id, ts, lat, lng, depth_m AS value FROM nav_track_scan")
    return q.select(
        "rec_id",
        F.col("ts").cast("timestamp").alias("ts"),
        F.col("lat").cast("double").alias("lat"),
        F.col("lng").cast("double").alias("lng"),
        F.col("value").cast("double").alias("value"),
    )


def compass_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return SU.compass_deviation(table(spark, data_dir, "compass_checks"))


def convert_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    poi = table(spark, data_dir, "poi_marks")
    return SU.convert_coordinates(poi).select("poi_id", "lat_dms", "lng_dms", "lat_back", "lng_back")


def sonde_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return SO.sonde_readings(
        nav(spark, data_dir),
        table(spark, data_dir, "sonde_layouts"),
        table(spark, data_dir, "sonde_fields"),
    )


def channel_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return SO.channel_labels(
        table(spark, data_dir, "map_requests"),
        nav(spark, data_dir),
        table(spark, data_dir, "sonde_layouts"),
        table(spark, data_dir, "sonde_fields"),
    )


def attach_sonde(spark: SparkSession, data_dir: str) -> DataFrame:
    return SO.attach_sonde(nav(spark, data_dir), tolerance_s=5)


def aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return W.align_sensors(
        table(spark, data_dir, "wind_seconds"),
        table(spark, data_dir, "gyro_seconds"),
        nav(spark, data_dir),
    )


def align_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return aligned(spark, data_dir)


def true_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """True wind of every second all three tables know (no writes)."""
    return W.true_wind(aligned(spark, data_dir))


def newest_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.newest_pending(aligned(spark, data_dir), 10000)


def current_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vessel: its newest position and motion, newest heading and newest wind.

    Each part is the newest second of its own table that carries the values
    (a repeated second resolved as ``align_sensors`` does); a vessel missing
    from a table has NULLs for that part.  One aggregation per table and two
    joins of per-vessel rows.
    """
    prepare(spark)
    state = M.latest_state(nav(spark, data_dir)).select(
        "vessel_id", F.col("ts").alias("nav_ts"), "lat", "lng", "cog_true", "sog_kn"
    )
    gyro = table(spark, data_dir, "gyro_seconds").where(F.col("heading_deg").isNotNull())
    heading = gyro.groupBy("vessel_id").agg(
        F.max_by(F.struct("ts", "heading_deg"), F.struct("ts", "n", "heading_deg")).alias("_h")
    ).select("vessel_id", F.col("_h.ts").alias("heading_ts"), F.col("_h.heading_deg").alias("heading_deg"))
    wind = table(spark, data_dir, "wind_seconds").where(
        F.col("angle_deg").isNotNull() & F.col("speed_kn").isNotNull()
    )
    latest_wind = wind.groupBy("vessel_id").agg(
        F.max_by(F.struct("ts", "angle_deg", "speed_kn"), F.struct("ts", "n", "angle_deg", "speed_kn")).alias("_w")
    ).select(
        "vessel_id",
        F.col("_w.ts").alias("wind_ts"),
        F.col("_w.angle_deg").alias("wind_angle_deg"),
        F.col("_w.speed_kn").alias("wind_speed_kn"),
    )
    return state.join(heading, "vessel_id", "full").join(latest_wind, "vessel_id", "full").select(
        "vessel_id", "nav_ts", "lat", "lng", "cog_true", "sog_kn",
        "heading_ts", "heading_deg", "wind_ts", "wind_angle_deg", "wind_speed_kn",
    )
