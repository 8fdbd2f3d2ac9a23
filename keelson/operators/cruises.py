"""Cruises: stretches of a vessel's track without a long break in logging.

A cruise starts at a logged second more than an hour after the one before it.
Series are cut in day-long chunks (see ``functions.series``), so a vessel with
years of track is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.series import chunk_of, previous_row, running_last

BREAK_S = 3600
DAY_S = 86400
EARTH_RADIUS_KM = 6371.0


def cruise_seconds(seconds: DataFrame, break_s: int = BREAK_S) -> DataFrame:
    """Add ``cruise_s``, the first second of the row's cruise, and ``prev_s``, the logged second before.

    ``seconds`` has one row per ``vessel_id`` and epoch second ``s``.
    """
    chunk = chunk_of(F.col("s"), DAY_S)
    ordered = previous_row(seconds, ["vessel_id"], "s", ["s"], chunk)
    starts = F.col("prev_s").isNull() | (F.col("s") - F.col("prev_s") > break_s)
    marked = ordered.withColumn("cruise_s", F.when(starts, F.col("s")))
    return running_last(marked, ["vessel_id"], "s", ["cruise_s"], chunk)


def missing_seconds(nav: DataFrame, break_s: int = BREAK_S) -> DataFrame:
    """Every second between a cruise's first and last logged second that is not logged itself."""
    logged = nav.select("vessel_id", F.unix_seconds("ts").alias("s")).distinct()
    after_gap = cruise_seconds(logged, break_s).where((F.col("cruise_s") < F.col("s")) & (F.col("s") - F.col("prev_s") > 1))
    # A gap inside a cruise is at most ``break_s`` long, which bounds each sequence.
    return after_gap.select(
        "vessel_id",
        F.timestamp_seconds("cruise_s").alias("cruise_start"),
        F.explode(F.sequence(F.col("prev_s") + 1, F.col("s") - 1)).alias("s"),
    ).select("vessel_id", "cruise_start", F.timestamp_seconds("s").alias("ts"))


def distance_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance on a sphere; NULL when a coordinate is."""
    p1, p2 = F.radians(lat1.cast("double")), F.radians(lat2.cast("double"))
    dl = F.radians(lng2.cast("double")) - F.radians(lng1.cast("double"))
    h = F.pow(F.sin((p2 - p1) / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def cruise_report(
    seconds: DataFrame, gyro: DataFrame, wind: DataFrame, true_wind: DataFrame, soundings: DataFrame
) -> DataFrame:
    """One row per vessel and cruise: span, distance, depth and the seconds each instrument covered.

    ``seconds`` is the track with one row per ``(vessel_id, ts)``; the other
    tables count where they hold a usable row for one of its seconds.
    """
    key = ["vessel_id", "ts"]

    def present(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*key).distinct().withColumn(name, F.lit(1))

    staged = cruise_seconds(seconds.select(*key, "lat", "lng", F.unix_seconds("ts").alias("s")))
    here = F.when(F.col("lat").isNotNull() & F.col("lng").isNotNull(), F.struct("lat", "lng"))
    placed = running_last(
        staged.withColumn("_from", here), ["vessel_id", "cruise_s"], "s", ["_from"], chunk_of(F.col("s"), DAY_S), inclusive=False
    )
    step = distance_km(F.col("_from.lat"), F.col("_from.lng"), F.col("lat"), F.col("lng"))
    joined = (
        placed.withColumn("_km", step)
        .join(present(gyro.where(F.col("heading_deg").isNotNull()), "_h"), key, "left")
        .join(present(wind.where(F.col("angle_deg").isNotNull() & F.col("speed_kn").isNotNull()), "_w"), key, "left")
        .join(present(true_wind, "_t"), key, "left")
        .join(soundings.select(*key, "depth_m"), key, "left")
    )
    return joined.groupBy("vessel_id", F.timestamp_seconds("cruise_s").alias("cruise_start")).agg(
        F.max("ts").alias("cruise_end"),
        F.count("*").alias("n"),
        F.count("_h").alias("n_heading"),
        F.count("_w").alias("n_wind"),
        F.count("_t").alias("n_true_wind"),
        F.count("depth_m").alias("n_soundings"),
        F.max("depth_m").alias("max_depth_m"),
        F.coalesce(F.sum("_km"), F.lit(0.0)).alias("distance_km"),
    )
