"""Scans of the stored telemetry tables.

Every table is one Parquet dataset under a data folder.  Scans are lazy, so
projections and filters applied later reach the Parquet reader
(``ReadSchema`` / ``PushedFilters`` in the plan).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from keelson.session import prepare

TABLES = (
    "nmea_lines",
    "nav_track",
    "gyro_seconds",
    "wind_seconds",
    "sonde_fields",
    "sonde_layouts",
    "compass_checks",
    "chart_soundings",
    "map_requests",
    "poi_marks",
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of one stored table ``name`` under ``data_dir``."""
    prepare(spark)
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
