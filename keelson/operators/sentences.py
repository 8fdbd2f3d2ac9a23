"""Framing and decoding of NMEA 0183 sentences, as column expressions only.

``frame_sentences`` validates each raw line and splits accepted ones into a
sentence id and its comma fields; every ``decode_*`` job then selects the
sentence kinds it understands and reads numbered fields.  Fields count from 1
after the id, so field n is ``fields[n - 1]``.  All of it is narrow: no shuffle
happens before the first ordered operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.text import plain_double, plain_int, strip_ws, xor_of_chars

# Sentence kinds whose lines carry no checksum (the anemometer's wind sentences).
NO_CHECKSUM_KINDS = ("MWV",)

# 1024 GPS weeks, the receiver week-number rollover.
ROLLOVER_DAYS = 7168


def field(n: int) -> Column:
    """Field ``n`` (1-based, after the sentence id) of the framed ``fields``."""
    return F.get(F.col("fields"), n - 1)


def kind_is(*suffixes: str) -> Column:
    """Sentence id ends with one of the three-letter kinds (any talker)."""
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | F.col("sentence_id").endswith(s)
    return cond


def _checked(raw: DataFrame) -> tuple[DataFrame, Column]:
    """Raw lines with the trimmed text and body, and the first failed check.

    Checks in order, the first failure naming the reason: ``empty``,
    ``short`` (length <= 6), ``no_dollar``; then, for kinds that carry one,
    ``no_checksum`` ('*' not third from last) and ``bad_checksum`` (the hex pair
    differs from the XOR of the characters between '$' and '*').
    """
    n = F.length(F.col("_l"))
    raw_id = F.regexp_extract(F.col("_l"), r"^\$([^,]*)", 1)
    no_sum = F.lit(False)
    for k in NO_CHECKSUM_KINDS:
        no_sum = no_sum | raw_id.endswith(k)
    star_ok = F.substring(F.col("_l"), -3, 1) == "*"
    body = F.when(F.col("_nosum"), F.expr("substring(_l, 2)")).otherwise(
        F.expr("substring(_l, 2, length(_l) - 4)")
    )
    pair = F.substring(F.col("_l"), -2, 2)
    given = F.when(pair.rlike(r"^[0-9A-Fa-f]{2}$"), F.conv(pair, 16, 10).cast("int"))
    reason = (
        F.when(n == 0, "empty")
        .when(n <= 6, "short")
        .when(F.substring(F.col("_l"), 1, 1) != "$", "no_dollar")
        .when(F.col("_nosum"), F.lit(None))
        .when(~star_ok, "no_checksum")
        .when(given.isNull() | (given != xor_of_chars(F.col("_body"))), "bad_checksum")
    )
    staged = (
        raw.withColumn("_l", strip_ws(F.col("line")))
        .withColumn("_nosum", no_sum)
        .withColumn("_body", body)
    )
    return staged, reason


def _id_and_fields(ok: Column | None = None) -> list[Column]:
    parts = F.split(F.col("_body"), ",")
    sentence_id = F.get(parts, 0)
    fields = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))
    if ok is not None:
        sentence_id, fields = F.when(ok, sentence_id), F.when(ok, fields)
    return [sentence_id.alias("sentence_id"), fields.alias("fields")]


def frame_sentences(raw: DataFrame, keep_line: bool = False) -> DataFrame:
    """Accept or reject every raw line; split accepted ones into id and fields.

    ``reject_reason`` names the first failed check (see ``_checked``); accepted
    lines have it NULL.  With ``keep_line`` the raw ``line`` stays in the
    output (for quarantine).
    """
    staged, reason = _checked(raw)
    framed = staged.withColumn("reject_reason", reason)
    return framed.select(
        *[c for c in raw.columns if keep_line or c != "line"],
        *_id_and_fields(F.col("reject_reason").isNull()),
        "reject_reason",
    )


def accepted(raw: DataFrame) -> DataFrame:
    """Framed lines that passed every check.

    The checks sit in the filter alone, so the checksum is computed once per
    line even after the optimizer pushes the filter below the projection.
    """
    staged, reason = _checked(raw)
    return staged.where(reason.isNull()).select(
        *[c for c in raw.columns if c != "line"],
        *_id_and_fields(),
        F.lit(None).cast("string").alias("reject_reason"),
    )


def rejected(raw: DataFrame) -> DataFrame:
    """Rejected lines with their reason, for a quarantine table (one narrow pass)."""
    return (
        frame_sentences(raw, keep_line=True)
        .where(F.col("reject_reason").isNotNull())
        .drop("sentence_id", "fields")
    )


def nmea_degrees(value: Column, hemisphere: Column, negative: str) -> Column:
    """ddmm.mmm text to signed decimal degrees; NULL when not a plain number."""
    x = plain_double(value)
    deg = F.floor(x / 100.0)
    dd = deg + (x - deg * 100.0) / 60.0
    return F.when(hemisphere == negative, -dd).otherwise(dd)


def position_columns() -> tuple[Column, Column]:
    """Latitude and longitude columns of a GLL or RMC sentence."""
    is_gll = F.col("sentence_id").endswith("GLL")
    lat = F.when(is_gll, nmea_degrees(field(1), field(2), "S")).otherwise(
        nmea_degrees(field(3), field(4), "S")
    )
    lng = F.when(is_gll, nmea_degrees(field(3), field(4), "W")).otherwise(
        nmea_degrees(field(5), field(6), "W")
    )
    return lat, lng


def decode_positions(sentences: DataFrame) -> DataFrame:
    """Signed latitude and longitude of accepted GLL and RMC sentences."""
    lat, lng = position_columns()
    return sentences.where(kind_is("GLL", "RMC")).select(
        "seq", "vessel_id", "sentence_id", lat.alias("lat"), lng.alias("lng")
    )


def motion_columns() -> dict[str, Column]:
    """Course, speed and variation of a VTG or RMC sentence (NULL when absent)."""
    vtg = F.col("sentence_id").endswith("VTG")
    rmc = F.col("sentence_id").endswith("RMC")
    var = plain_double(field(10))
    return {
        "cog_true": F.when(vtg, plain_double(field(1))).when(rmc, plain_double(field(8))),
        "cog_mag": F.when(vtg, plain_double(field(3))),
        "sog_kn": F.when(vtg, plain_double(field(5))).when(rmc, plain_double(field(7))),
        "sog_kmh": F.when(vtg, plain_double(field(7))),
        "mag_var": F.when(rmc, F.when(field(11) == "W", -var).otherwise(var)),
    }


def decode_motion(sentences: DataFrame) -> DataFrame:
    """Course over ground, speed and magnetic variation from VTG and RMC."""
    cols = motion_columns()
    return sentences.where(kind_is("VTG", "RMC")).select(
        "seq", "vessel_id", "sentence_id", *[c.alias(k) for k, c in cols.items()]
    )


def fix_columns() -> dict[str, Column]:
    """GGA fix quality, satellites, dilution and altitude."""
    return {
        "fix_quality": plain_int(field(6)),
        "n_sats": plain_int(field(7)),
        "hdop": plain_double(field(8)),
        "alt_m": plain_double(field(9)),
    }


def decode_fix_quality(sentences: DataFrame) -> DataFrame:
    """Fix quality, satellite count, HDOP and altitude of accepted GGA sentences."""
    return sentences.where(kind_is("GGA")).select(
        "seq", "vessel_id", *[c.alias(k) for k, c in fix_columns().items()]
    )


def depth_column(with_dbx: bool = True) -> Column:
    """Depth in metres: DPT field 1; DBT, DBS, DBK field 3 when ``with_dbx``."""
    dpt = F.col("sentence_id").endswith("DPT")
    col = F.when(dpt, plain_double(field(1)))
    if with_dbx:
        col = col.when(kind_is("DBT", "DBS", "DBK"), plain_double(field(3)))
    return col


def decode_depth(sentences: DataFrame, with_dbx: bool = True) -> DataFrame:
    """Depth soundings of DPT (and optionally DBT, DBS, DBK) sentences."""
    kinds = ("DPT", "DBT", "DBS", "DBK") if with_dbx else ("DPT",)
    return sentences.where(kind_is(*kinds)).select(
        "seq",
        "vessel_id",
        F.substring(F.col("sentence_id"), -3, 3).alias("kind"),
        depth_column(with_dbx).alias("depth_m"),
    )


def water_temp_column() -> Column:
    """MTW temperature in Celsius, converting readings flagged Fahrenheit."""
    t = plain_double(field(1))
    return F.when(F.coalesce(field(2).startswith("F"), F.lit(False)), (t - 32.0) * 5.0 / 9.0).otherwise(t)


def decode_water_temp(sentences: DataFrame) -> DataFrame:
    """Water temperature of accepted MTW sentences of any talker."""
    return sentences.where(kind_is("MTW")).select(
        "seq", "vessel_id", water_temp_column().alias("temp_c")
    )


def clock_column() -> Column:
    """ZDA date and time as a whole-second UTC timestamp, NULL when invalid."""
    hms = F.substring(field(1), 1, 6)
    ok = (
        hms.rlike(r"^[0-9]{6}$")
        & field(2).rlike(r"^[0-9]+$")
        & field(3).rlike(r"^[0-9]+$")
        & field(4).rlike(r"^[0-9]{4}$")
    )
    sec = F.substring(hms, 5, 2).try_cast("int")
    ts = F.try_make_timestamp(
        field(4).try_cast("int"),
        field(3).try_cast("int"),
        field(2).try_cast("int"),
        F.substring(hms, 1, 2).try_cast("int"),
        F.substring(hms, 3, 2).try_cast("int"),
        sec,
    )
    return F.when(ok & (sec < 60), ts).cast("timestamp")


def decode_clock(sentences: DataFrame) -> DataFrame:
    """GPS clock of accepted ZDA sentences, without rollover repair."""
    return sentences.where(kind_is("ZDA")).select(
        "seq", "vessel_id", "feed", clock_column().alias("gps_ts")
    )


def rollover_repaired(ts: Column, rule: str = "before_2009", start=None, end=None) -> Column:
    """``ts`` moved forward 1024 weeks under ``rule``.

    Rules: ``before_2009`` (year < 2009), ``always``, or ``range`` (only where
    ``start <= ts < end``, a bulk repair of a known bad stretch).
    """
    shifted = ts + F.expr(f"INTERVAL {ROLLOVER_DAYS} DAYS")
    if rule == "always":
        return shifted
    if rule == "range":
        cond = (ts >= F.lit(start).cast("timestamp")) & (ts < F.lit(end).cast("timestamp"))
    else:
        cond = F.year(ts) < 2009
    return F.when(cond, shifted).otherwise(ts)


def repair_week_rollover(df: DataFrame, rule: str = "before_2009", start=None, end=None) -> DataFrame:
    """Stored rows with ``ts`` repaired and a ``repaired`` flag."""
    fixed = rollover_repaired(F.col("ts"), rule, start, end)
    return df.withColumn("_fixed", fixed).select(
        *[c for c in df.columns if c != "ts"],
        F.col("_fixed").alias("ts"),
        (F.col("_fixed") != F.col("ts")).alias("repaired"),
    )


def decode_heading(sentences: DataFrame) -> DataFrame:
    """Gyro heading of accepted HDT sentences, with the receive time."""
    return sentences.where(kind_is("HDT")).select(
        "seq", "vessel_id", "feed", "recv_ts", plain_double(field(1)).alias("heading_deg")
    )


def decode_wind(sentences: DataFrame) -> DataFrame:
    """Apparent wind of MWV sentences in knots (field 4 'N') with status 'A'."""
    return sentences.where(kind_is("MWV") & (field(4) == "N") & (field(5) == "A")).select(
        "seq",
        "vessel_id",
        "recv_ts",
        plain_double(field(1)).alias("angle_deg"),
        plain_double(field(3)).alias("speed_kn"),
    )
