"""Roll-ups, compass checks, local time and coordinate text.

Plain aggregations and row-wise column expressions; the roll-up expands each
row into its three time buckets once and aggregates them in one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.angles import signed_difference

GRAINS = ("minute", "hour", "day")


def time_rollup(rows: DataFrame, grains=GRAINS) -> DataFrame:
    """Per vessel, grain and bucket: rows, rows with depth and means of depth, temperature, speed."""
    buckets = F.explode(
        F.array(*[F.struct(F.lit(g).alias("grain"), F.date_trunc(g, "ts").alias("bucket_start")) for g in grains])
    )
    expanded = rows.select(
        "vessel_id", buckets.alias("_b"), "depth_m", "temp_c", "sog_kn"
    ).select("vessel_id", "_b.grain", "_b.bucket_start", "depth_m", "temp_c", "sog_kn")
    return expanded.groupBy("vessel_id", "grain", "bucket_start").agg(
        F.count("*").alias("n"),
        F.count("depth_m").alias("n_depth"),
        F.avg(F.col("depth_m").cast("double")).alias("mean_depth_m"),
        F.avg(F.col("temp_c").cast("double")).alias("mean_temp_c"),
        F.avg(F.col("sog_kn").cast("double")).alias("mean_sog_kn"),
    )


def compass_deviation(checks: DataFrame, sector_deg: int = 10) -> DataFrame:
    """Mean wrapped gyro-minus-fluxgate difference per vessel and gyro heading sector."""
    ok = checks.where(F.col("gyro").isNotNull() & F.col("flux").isNotNull())
    g = F.col("gyro").cast("double")
    d = signed_difference(g, F.col("flux").cast("double"))
    return ok.groupBy(
        "vessel_id", (F.floor(g / sector_deg) * sector_deg).cast("int").alias("sector_deg")
    ).agg(F.count("*").alias("n"), F.avg(d).alias("mean_dev_deg"))


def localize_times(rows: DataFrame, zone: str = "America/Chicago") -> DataFrame:
    """Local wall-clock text and UTC offset in minutes for each row's ``ts``."""
    local = F.from_utc_timestamp("ts", zone)
    return rows.select(
        "*",
        F.date_format(local, "yyyy-MM-dd HH:mm:ss").alias("local_time"),
        ((F.unix_seconds(local) - F.unix_seconds("ts")) / 60).cast("int").alias("utc_offset_min"),
    )


def to_dms(x: Column, positive: str, negative: str) -> Column:
    """Decimal degrees to 'D MM SS.SS H' text (hundredths of a second, halves away from zero)."""
    a = F.abs(x.cast("decimal(12,7)"))
    total = F.round(a * 3600, 2)
    deg = F.floor(total / 3600)
    mins = F.floor((total - deg * 3600) / 60)
    secs = total - deg * 3600 - mins * 60
    hemi = F.when(x < 0, F.lit(negative)).otherwise(F.lit(positive))
    return F.format_string("%d %02d %05.2f %s", deg.cast("long"), mins.cast("int"), secs.cast("double"), hemi)


def from_dms(text: Column, negative: str) -> Column:
    """'D MM SS.SS H' text back to signed decimal degrees; the sign is applied last."""
    parts = F.split(text, " ")
    mag = (
        F.get(parts, 0).cast("double")
        + F.get(parts, 1).cast("double") / 60.0
        + F.get(parts, 2).cast("double") / 3600.0
    )
    return F.when(F.get(parts, 3) == negative, -mag).otherwise(mag)


def convert_coordinates(points: DataFrame) -> DataFrame:
    """Points with degrees-minutes-seconds text and the text converted back."""
    staged = points.select(
        "*",
        to_dms(F.col("lat"), "N", "S").alias("lat_dms"),
        to_dms(F.col("lng"), "E", "W").alias("lng_dms"),
    )
    return staged.select(
        "*",
        from_dms(F.col("lat_dms"), "S").alias("lat_back"),
        from_dms(F.col("lng_dms"), "W").alias("lng_back"),
    )
