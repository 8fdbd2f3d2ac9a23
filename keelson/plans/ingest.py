"""Jobs over the raw sentence table: framing, decoding and per-second summaries.

Each function takes a session and the folder holding the stored tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import sensors
from keelson.operators import sentences as S
from keelson.session import prepare
from keelson.sources.tables import table

RAW_COLUMNS = ["seq", "vessel_id", "feed", "recv_ts", "line"]


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return table(spark, data_dir, "nmea_lines").select(*RAW_COLUMNS)


def accepted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.accepted(raw_lines(spark, data_dir))


def frame_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line accepted or rejected with a reason."""
    return S.frame_sentences(raw_lines(spark, data_dir))


def quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line that fails framing, unchanged, with the reason it failed."""
    return S.rejected(raw_lines(spark, data_dir))


def decode_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.decode_positions(accepted_lines(spark, data_dir))


def decode_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.decode_motion(accepted_lines(spark, data_dir))


def decode_fix_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.decode_fix_quality(accepted_lines(spark, data_dir))


def decode_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.decode_depth(accepted_lines(spark, data_dir), with_dbx=True)


def decode_water_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.decode_water_temp(accepted_lines(spark, data_dir))


def decode_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.decode_clock(accepted_lines(spark, data_dir))


def decode_heading(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.decode_heading(accepted_lines(spark, data_dir))


def decode_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.decode_wind(accepted_lines(spark, data_dir))


def sentence_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensors.sentence_timing(S.frame_sentences(raw_lines(spark, data_dir)))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensors.feed_outages(raw_lines(spark, data_dir), timeout_s=30.0)


def wind_gust_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensors.wind_gust_summary(sensors.wind_samples(accepted_lines(spark, data_dir), "wind"))


def heading_by_burst(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensors.heading_by_burst(accepted_lines(spark, data_dir), "capture")


def stamp_burst_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensors.stamp_burst_samples(accepted_lines(spark, data_dir), "capture")
