"""Sounding tables: merging sources, choosing them, and gridding depth.

Cells are integer ids ``iy = round(lat * r)``, ``ix = round(lng * r)`` taken
exactly on the stored decimals (halves away from zero), so cell membership
never depends on floating point.  Sums stay decimal and are divided once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.track import track_seconds

CELLS_PER_DEGREE = 10000
# The spacing of the chart soundings.
CHART_CELLS_PER_DEGREE = 2000
RECENT_COLOR = "#FF6666"
OLD_COLOR = "#FFFFFF50"

SOUNDING_COLUMNS = ["source", "sounding_id", "vessel_id", "ts", "lat", "lng", "depth_m"]


def merge_soundings(kept: DataFrame, chart: DataFrame) -> DataFrame:
    """Bag union of kept vessel soundings and undated chart soundings, tagged by source."""
    vessel = kept.select(
        F.lit("vessel").alias("source"),
        F.col("rec_id").alias("sounding_id"),
        "vessel_id",
        "ts",
        "lat",
        "lng",
        "depth_m",
    )
    charted = chart.select(
        F.lit("chart").alias("source"),
        F.col("id").alias("sounding_id"),
        F.lit(None).cast("long").alias("vessel_id"),
        F.lit(None).cast("timestamp").alias("ts"),
        "lat",
        "lng",
        "depth_m",
    )
    return vessel.unionByName(charted)


def select_source(soundings: DataFrame, which: str, as_of) -> DataFrame:
    """Rows admitted by one source choice: ``chart``, ``vessel`` or ``both``.

    ``vessel`` admits dated rows up to ``as_of`` and also any row with depth
    at most 0.5 m (shore points), chart rows included.
    """
    cut = F.lit(as_of).cast("timestamp")
    if which == "chart":
        cond = F.col("ts").isNull()
    elif which == "vessel":
        cond = (F.col("ts") <= cut) | (F.col("depth_m") <= 0.5)
    elif which == "both":
        cond = F.col("ts").isNull() | (F.col("ts") <= cut)
    else:
        raise ValueError(f"unknown source choice {which!r}")
    return soundings.where(F.coalesce(cond, F.lit(False)))


def cell_id(coord: Column, per_degree: int = CELLS_PER_DEGREE) -> Column:
    """Integer cell id of a decimal coordinate, rounding halves away from zero."""
    digits = len(str(per_degree)) - 1
    if 10**digits == per_degree:
        return (F.round(coord, digits) * per_degree).cast("long")
    return F.round(coord.cast("decimal(20,10)") * per_degree, 0).cast("long")


def cell_sums(soundings: DataFrame, per_degree: int = CELLS_PER_DEGREE) -> DataFrame:
    """Per cell: exact depth sum, count and newest time (partial aggregation first)."""
    ok = soundings.where(
        F.col("lat").isNotNull() & F.col("lng").isNotNull() & F.col("depth_m").isNotNull()
    )
    return ok.groupBy(
        cell_id(F.col("lat"), per_degree).alias("iy"), cell_id(F.col("lng"), per_degree).alias("ix")
    ).agg(
        F.sum("depth_m").cast("decimal(20,2)").alias("sum_depth_m"),
        F.count("*").alias("n"),
        F.max("ts").alias("max_ts"),
    )


def cell_centre(cell: Column, per_degree: int = CELLS_PER_DEGREE) -> Column:
    """Cell id back to degrees as DECIMAL(10,4) (exact for 1/10000-degree cells)."""
    return (cell.cast("decimal(20,0)") / F.lit(per_degree)).cast("decimal(10,4)")


def grid_average(soundings: DataFrame, per_degree: int = CELLS_PER_DEGREE) -> DataFrame:
    """Mean depth and newest time per cell."""
    sums = cell_sums(soundings, per_degree)
    return sums.select(
        "iy",
        "ix",
        cell_centre(F.col("iy"), per_degree).alias("lat"),
        cell_centre(F.col("ix"), per_degree).alias("lng"),
        "n",
        (F.col("sum_depth_m").cast("double") / F.col("n")).alias("mean_depth_m"),
        "max_ts",
    )


def flag_recent_cells(grid: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Recency flag and colour per cell, with negative mean depth clamped to 0."""
    cut = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {hours} HOURS")
    recent = F.coalesce(F.col("max_ts") > cut, F.lit(False))
    depth = F.when(F.col("mean_depth_m") < 0, F.lit(0.0)).otherwise(F.col("mean_depth_m"))
    return grid.select(
        "*",
        depth.alias("depth_m"),
        recent.alias("recent"),
        F.when(recent, RECENT_COLOR).otherwise(OLD_COLOR).alias("color"),
    )


def track_coverage(kept: DataFrame, decimals: int = 5) -> DataFrame:
    """Distinct surveyed positions per vessel at ``decimals``, where depth was positive."""
    ok = kept.where(F.col("lat").isNotNull() & F.col("lng").isNotNull() & (F.col("depth_m") > 0))
    return ok.select(
        "vessel_id",
        F.round("lat", decimals).cast(f"decimal({3 + decimals},{decimals})").alias("lat"),
        F.round("lng", decimals).cast(f"decimal({3 + decimals},{decimals})").alias("lng"),
    ).distinct()


def stable_cells(nav: DataFrame, decimals: int = 4) -> DataFrame:
    """Cells whose depths vary little: population deviation below half the absolute mean."""
    rows = track_seconds(nav.select("rec_id", "vessel_id", "ts", "lat", "lng", "depth_m")).where(
        F.col("lat").isNotNull() & F.col("lng").isNotNull() & F.col("depth_m").isNotNull()
    )
    d = F.col("depth_m").cast("double")
    cells = rows.groupBy(
        F.round("lat", decimals).cast(f"decimal({3 + decimals},{decimals})").alias("lat"),
        F.round("lng", decimals).cast(f"decimal({4 + decimals},{decimals})").alias("lng"),
    ).agg(
        F.count("*").alias("n"),
        (F.sum("depth_m").cast("double") / F.count("*")).alias("mean_depth_m"),
        F.stddev_pop(d).alias("sd_depth_m"),
        F.max("ts").alias("max_ts"),
    )
    return cells.where(F.col("sd_depth_m") < F.abs(F.col("mean_depth_m") / 2))


def scale_soundings(soundings: DataFrame, position_scale: int = 10**6, depth_scale: int = 10**4) -> DataFrame:
    """Soundings as scaled integers: position x ``position_scale``, depth x ``depth_scale``."""
    return soundings.select(
        "source",
        "sounding_id",
        F.round(F.col("lat") * position_scale, 0).cast("long").alias("lat_s"),
        F.round(F.col("lng") * position_scale, 0).cast("long").alias("lng_s"),
        F.round(F.col("depth_m") * depth_scale, 0).cast("long").alias("depth_s"),
    )


def unscale_soundings(scaled: DataFrame, position_scale: int = 10**6, depth_scale: int = 10**4) -> DataFrame:
    """Inverse of ``scale_soundings``, back to decimals."""
    pdig = len(str(position_scale)) - 1
    ddig = len(str(depth_scale)) - 1
    return scaled.select(
        "*",
        (F.col("lat_s").cast("decimal(20,0)") / position_scale).cast(f"decimal({4 + pdig},{pdig})").alias("lat_back"),
        (F.col("lng_s").cast("decimal(20,0)") / position_scale).cast(f"decimal({4 + pdig},{pdig})").alias("lng_back"),
        (F.col("depth_s").cast("decimal(20,0)") / depth_scale).cast("decimal(6,2)").alias("depth_back"),
    )


def before(ts_limit) -> Column:
    """Rows undated, or dated strictly before ``ts_limit``."""
    if isinstance(ts_limit, dt.date) and not isinstance(ts_limit, dt.datetime):
        ts_limit = dt.datetime(ts_limit.year, ts_limit.month, ts_limit.day)
    return F.col("ts").isNull() | (F.col("ts") < F.lit(ts_limit).cast("timestamp"))


def chart_changes(soundings: DataFrame, per_degree: int = CHART_CELLS_PER_DEGREE) -> DataFrame:
    """Surveyed minus charted mean depth per cell that has both, rounded exactly to centimetres."""
    ok = soundings.where(F.col("lat").isNotNull() & F.col("lng").isNotNull() & F.col("depth_m").isNotNull())
    centimetres = (F.col("depth_m") * 100).cast("long")

    def of(source: str, value: Column) -> Column:
        return F.when(F.col("source") == source, value)

    cells = (
        ok.groupBy(cell_id(F.col("lat"), per_degree).alias("iy"), cell_id(F.col("lng"), per_degree).alias("ix"))
        .agg(
            F.count(of("chart", F.lit(1))).alias("n_chart"),
            F.sum(of("chart", centimetres)).alias("_chart"),
            F.count(of("vessel", F.lit(1))).alias("n_survey"),
            F.sum(of("vessel", centimetres)).alias("_survey"),
            F.max("ts").alias("last_ts"),
        )
        .where((F.col("n_chart") > 0) & (F.col("n_survey") > 0))
    )
    # Whole numbers keep halves exact: round(d / p) = sign(d) * ((2|d| + p) div 2p).
    wide = cells.withColumn(
        "_d", F.expr("CAST(_survey AS DECIMAL(18,0)) * CAST(n_chart AS DECIMAL(18,0)) - CAST(_chart AS DECIMAL(18,0)) * CAST(n_survey AS DECIMAL(18,0))")
    ).withColumn("_p", F.expr("CAST(n_chart AS DECIMAL(18,0)) * CAST(n_survey AS DECIMAL(18,0))"))
    change = F.expr("CAST(sign(_d) AS INT) * ((2 * abs(_d) + _p) div (2 * _p))")
    return wide.select(
        "iy",
        "ix",
        "n_chart",
        (F.col("_chart") / 100 / F.col("n_chart")).alias("chart_depth_m"),
        "n_survey",
        (F.col("_survey") / 100 / F.col("n_survey")).alias("survey_depth_m"),
        (change.cast("decimal(20,0)") / 100).cast("decimal(8,2)").alias("change_m"),
        "last_ts",
    )


def repeat_visits(clean: DataFrame, gap_s: int = 600, per_degree: int = 2000) -> DataFrame:
    """Mean depth of each visit of a cell against that of the next visit, by any vessel.

    A vessel's soundings in a cell belong to one visit while none comes more than
    ``gap_s`` seconds after the one before.
    """
    placed = clean.where("lat is not null and lng is not null").select(
        cell_id(F.col("lat"), per_degree).alias("iy"), cell_id(F.col("lng"), per_degree).alias("ix"), "vessel_id", "ts",
        (F.col("depth_m") * 100).cast("long").alias("_cm"),
    )
    cell = ["iy", "ix"]
    in_order = Window.partitionBy(*cell, "vessel_id").orderBy("ts")
    pause = F.unix_seconds("ts") - F.unix_seconds(F.lag("ts").over(in_order)) > gap_s
    numbered = placed.withColumn("_new", pause.cast("int")).withColumn("_visit", F.sum("_new").over(in_order))
    visits = numbered.groupBy(*cell, "vessel_id", F.coalesce("_visit", F.lit(0)).alias("_visit")).agg(
        F.min("ts").alias("start_ts"), F.sum("_cm").alias("_cm"), F.count("*").alias("_n")
    ).withColumn("depth_m", F.col("_cm") / F.col("_n") / 100)
    by_start = Window.partitionBy(*cell).orderBy("start_ts", "vessel_id")
    following = [F.lead(c).over(by_start).alias(f"next_{c.strip('_')}") for c in ("vessel_id", "start_ts", "depth_m", "_cm", "_n")]
    # The change in whole centimetres, halves away from zero, from the exact means.
    rise, parts = F.col("next_cm") * F.col("_n") - F.col("_cm") * F.col("next_n"), F.col("_n") * F.col("next_n")
    cents = F.signum(rise).cast("long") * F.floor((2 * F.abs(rise) + parts).cast("decimal(38,0)") / (2 * parts))
    return visits.select("*", *following).where("next_start_ts is not null").select(
        *cell, "start_ts", "vessel_id", "depth_m", "next_vessel_id", "next_start_ts", "next_depth_m",
        (cents.cast("decimal(10,0)") / 100).cast("decimal(8,2)").alias("change_m"),
    )
