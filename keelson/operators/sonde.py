"""Water-quality (sonde) channels: slot layouts, channel names and readings.

A navigation row's ``sonde`` map holds reading text by slot number; the
row's ``layout_id`` says which channel each slot carries.  Layouts (a few
rows) and channel names (a few dozen) are dimension tables; Spark broadcasts them
where their measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions.series import chunk_of, running_last
from keelson.functions.text import plain_double, strip_ws
from keelson.operators.soundings import cell_id

SLOTS = 24

# Written by the collector in place of a reading it does not have.
MISSING_READING = -99999


def layout_slots(layouts: DataFrame) -> DataFrame:
    """Long form of the layout table: ``layout_id, slot, field_id``."""
    stack = ", ".join(f"{i}, slot_{i:02d}" for i in range(1, SLOTS + 1))
    return layouts.selectExpr(
        "layout_id", f"stack({SLOTS}, {stack}) as (slot, field_id)"
    ).select("layout_id", F.col("slot").cast("int"), F.col("field_id").cast("int"))


def field_names(fields: DataFrame) -> DataFrame:
    """Channel dictionary with descriptions trimmed of white space."""
    return fields.select("field_id", strip_ws("description").alias("description"))


def sonde_readings(nav: DataFrame, layouts: DataFrame, fields: DataFrame) -> DataFrame:
    """One row per sonde entry, named through its own row's layout."""
    entries = nav.where(F.col("sonde").isNotNull()).select(
        "rec_id", "vessel_id", "ts", "layout_id", F.explode("sonde").alias("slot", "text")
    )
    dim = layout_slots(layouts).join(field_names(fields), "field_id", "left")
    named = entries.join(dim, ["layout_id", "slot"], "left")
    return named.select(
        "rec_id",
        "vessel_id",
        "ts",
        F.col("slot").cast("int").alias("slot"),
        "field_id",
        "description",
        "text",
        plain_double(strip_ws("text")).alias("value"),
    )


def first_row_from(requests: DataFrame, nav: DataFrame, at: str = "start_ts", chunk_s: int = 86400) -> DataFrame:
    """Per request, the vessel's first row (least ts, then rec_id) at or after ``at``.

    A NULL ``at`` takes the vessel's first row of all.  Probes are unioned
    into the rows and the next row is carried backwards in day chunks.
    """
    low = F.lit(-(1 << 62))
    rows = nav.select(
        "vessel_id",
        F.lit(None).cast("long").alias("map_id"),
        F.unix_micros("ts").alias("_us"),
        F.struct(F.unix_micros("ts").alias("t"), F.lit(1).alias("k"), F.col("rec_id").alias("r")).alias("_o"),
        F.struct("rec_id", "ts", "layout_id").alias("_row"),
    )
    us = F.coalesce(F.unix_micros(at), low)
    probes = requests.select(
        "vessel_id",
        "map_id",
        us.alias("_us"),
        F.struct(us.alias("t"), F.lit(0).alias("k"), F.lit(0).cast("long").alias("r")).alias("_o"),
        F.lit(None).cast(rows.schema["_row"].dataType).alias("_row"),
    )
    carried = running_last(
        rows.unionByName(probes),
        ["vessel_id"],
        "_o",
        ["_row"],
        chunk_of(F.greatest(F.col("_us"), F.lit(0)), chunk_s * 1_000_000),
        inclusive=False,
        descending=True,
    )
    return carried.where(F.col("map_id").isNotNull() & F.col("_row").isNotNull()).select(
        "map_id",
        F.col("_row").getField("rec_id").alias("rec_id"),
        F.col("_row").getField("ts").alias("ts"),
        F.col("_row").getField("layout_id").alias("layout_id"),
    )


def channel_labels(requests: DataFrame, nav: DataFrame, layouts: DataFrame, fields: DataFrame) -> DataFrame:
    """Per request, the channels of the layout in force at its start, with trimmed names."""
    first = first_row_from(requests, nav, "start_ts").where(F.col("layout_id").isNotNull())
    dim = layout_slots(layouts).where(F.col("field_id") > 0)
    named = first.join(dim, "layout_id").join(field_names(fields), "field_id", "left")
    return named.select("map_id", "slot", "layout_id", "field_id", "description")


def attach_sonde(nav: DataFrame, tolerance_s: int = 5, chunk_s: int = 3600) -> DataFrame:
    """Each stored second with the latest sonde record no older than ``tolerance_s``.

    Records are the rows where a collector wrote the ``sonde`` map.  Once the
    newest record is older than the tolerance (the collector stopped), the
    second gets none.
    """
    staged = nav.select(
        "rec_id",
        "vessel_id",
        "ts",
        F.struct(F.unix_micros("ts"), F.col("rec_id")).alias("_o"),
        F.when(F.col("sonde").isNotNull(), F.struct("ts", "layout_id", "sonde")).alias("_rec"),
    )
    carried = running_last(
        staged, ["vessel_id"], "_o", ["_rec"], chunk_of(F.unix_seconds("ts"), chunk_s)
    )
    age = F.unix_seconds("ts") - F.unix_seconds(F.col("_rec").getField("ts"))
    fresh = F.col("_rec").isNotNull() & (age <= tolerance_s)
    return carried.select(
        "rec_id",
        "vessel_id",
        "ts",
        F.when(fresh, F.col("_rec").getField("ts")).alias("sonde_ts"),
        F.when(fresh, F.col("_rec").getField("layout_id")).alias("layout_id"),
        F.when(fresh, F.col("_rec").getField("sonde")).alias("sonde"),
    )


def daily_summary(readings: DataFrame) -> DataFrame:
    """Per vessel, UTC day and channel: entries, usable ones, and their range and mean.

    Entries that are not numbers and the missing-reading mark count only in ``n``.
    """
    usable = F.when(F.col("value") != MISSING_READING, F.col("value"))
    return (
        readings.where(F.col("field_id") > 0)
        .groupBy("vessel_id", F.to_date("ts").alias("day"), "field_id")
        .agg(
            F.max("description").alias("description"),
            F.count("*").alias("n"),
            F.count(usable).alias("n_valid"),
            F.min(usable).alias("min_value"),
            F.max(usable).alias("max_value"),
            F.avg(usable).alias("mean_value"),
        )
    )


def monthly_atlas(positions: DataFrame, readings: DataFrame, lag_s: int = 2) -> DataFrame:
    """Mean reading per channel, month and 1/10000-degree cell over the whole fleet.

    Water reaches the sonde ``lag_s`` seconds after it was taken in, so each reading
    counts where its vessel was that much earlier.
    """
    usable = readings.where("field_id > 0 and value is not null and value != -99999").select(
        "vessel_id", (F.col("ts") - F.make_dt_interval(secs=F.lit(lag_s))).alias("ts"), "field_id", "description", "value"
    )
    placed = positions.where("lat is not null and lng is not null").select("vessel_id", "ts", "lat", "lng").join(usable, ["vessel_id", "ts"])
    return placed.groupBy(
        "field_id", F.trunc("ts", "month").alias("month"), cell_id(F.col("lat")).alias("iy"), cell_id(F.col("lng")).alias("ix")
    ).agg(F.first("description").alias("description"), F.count("*").alias("n"), F.avg("value").alias("mean_value"), F.max("ts").alias("last_ts"))
