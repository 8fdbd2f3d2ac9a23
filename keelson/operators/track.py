"""Navigation records from sentence streams, and per-second track helpers.

``assemble_track`` replays the logger's registers: each measure holds the
value of the latest sentence that set it (an empty field sets it to NULL) and
every valid ZDA clock emits one row with the registers as they stand.  The
replay is a carry-forward over ``(vessel_id, feed)`` in ``seq`` order, run in
bounded chunks of ``seq`` (see ``keelson.functions.series``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.series import chunk_of, running_last
from keelson.operators.sentences import (
    clock_column,
    depth_column,
    fix_columns,
    kind_is,
    motion_columns,
    position_columns,
    rollover_repaired,
    water_temp_column,
)

TRACK_MEASURES = (
    "lat",
    "lng",
    "depth_m",
    "temp_c",
    "fix_quality",
    "n_sats",
    "hdop",
    "alt_m",
    "cog_true",
    "cog_mag",
    "sog_kn",
    "sog_kmh",
    "mag_var",
)

DEFAULT_CHUNK_LINES = 1 << 20


def _register_setters() -> dict[str, Column]:
    """Per measure: a one-field struct on lines that set it, NULL elsewhere."""
    lat, lng = position_columns()
    motion = motion_columns()
    fix = fix_columns()
    pos = kind_is("GLL", "RMC")
    vtg = kind_is("VTG")
    rmc = kind_is("RMC")
    gga = kind_is("GGA")
    sources = {
        "lat": (pos, lat),
        "lng": (pos, lng),
        "depth_m": (kind_is("DPT"), depth_column(with_dbx=False)),
        "temp_c": (kind_is("MTW"), water_temp_column()),
        "fix_quality": (gga, fix["fix_quality"]),
        "n_sats": (gga, fix["n_sats"]),
        "hdop": (gga, fix["hdop"]),
        "alt_m": (gga, fix["alt_m"]),
        "cog_true": (vtg | rmc, motion["cog_true"]),
        "cog_mag": (vtg, motion["cog_mag"]),
        "sog_kn": (vtg | rmc, motion["sog_kn"]),
        "sog_kmh": (vtg, motion["sog_kmh"]),
        "mag_var": (rmc, motion["mag_var"]),
    }
    return {k: F.when(cond, F.struct(v.alias("v"))) for k, (cond, v) in sources.items()}


def _staged_registers(sentences: DataFrame, initial: DataFrame | None) -> DataFrame:
    """Register setters per accepted line, plus carried-in registers as a first pseudo-line."""
    setters = _register_setters()
    staged = sentences.select(
        "vessel_id",
        "feed",
        "seq",
        F.when(kind_is("ZDA"), clock_column()).alias("_clock"),
        kind_is("ZDA").alias("_zda"),
        *[c.alias(k) for k, c in setters.items()],
    )
    if initial is not None:
        carried_in = initial.select(
            "vessel_id",
            "feed",
            F.lit(-(1 << 62)).cast("long").alias("seq"),
            F.lit(None).cast("timestamp").alias("_clock"),
            F.lit(False).alias("_zda"),
            *[F.col(k) for k in setters],
        )
        staged = staged.unionByName(carried_in)
    return staged


def assemble_track(
    sentences: DataFrame,
    rollover_rule: str = "before_2009",
    chunk_lines: int = DEFAULT_CHUNK_LINES,
    initial: DataFrame | None = None,
) -> DataFrame:
    """One navigation row per valid ZDA of accepted sentences, registers as they stand.

    Registers start NULL per ``(vessel_id, feed)``, or at the values in
    ``initial`` (see ``register_state``) when continuing an earlier stretch.
    ``ts`` is the ZDA clock after the rollover repair.  Rows repeating a
    ``(vessel_id, ts)`` keep the lowest ``seq``.
    """
    staged = _staged_registers(sentences, initial)
    carried = running_last(
        staged,
        ["vessel_id", "feed"],
        "seq",
        list(TRACK_MEASURES),
        chunk_of(F.col("seq"), chunk_lines),
    )
    rows = carried.where(F.col("_zda") & F.col("_clock").isNotNull()).select(
        "vessel_id",
        "seq",
        rollover_repaired(F.col("_clock"), rollover_rule).alias("ts"),
        *[
            F.col(k).getField("v").cast("int" if k in ("fix_quality", "n_sats") else "double").alias(k)
            for k in TRACK_MEASURES
        ],
    )
    return first_per_key(rows, ["vessel_id", "ts"], "seq").select(
        "vessel_id", "ts", "seq", *TRACK_MEASURES
    )


def register_state(sentences: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """Registers per ``(vessel_id, feed)`` after all ``sentences`` (one aggregation)."""
    staged = _staged_registers(sentences, initial)
    return staged.groupBy("vessel_id", "feed").agg(
        *[
            F.max_by(F.col(k), F.when(F.col(k).isNotNull(), F.col("seq"))).alias(k)
            for k in TRACK_MEASURES
        ]
    )


def first_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One row per ``keys``: the one with the lowest ``order`` (an aggregate, not a window)."""
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    return (
        df.groupBy(*keys)
        .agg(F.min_by(packed, F.col(order)).alias("_row"))
        .select(*keys, *[F.col("_row").getField(c).alias(c) for c in others])
    )


def track_seconds(nav: DataFrame) -> DataFrame:
    """Stored navigation rows, one per ``(vessel_id, ts)``: the lowest ``rec_id``."""
    return first_per_key(nav, ["vessel_id", "ts"], "rec_id")
