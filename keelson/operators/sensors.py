"""Per-second sensor summaries and timing of the sentence feeds.

Heading and wind samples fall in half-open one-second windows of their receive
time and are summarised by circular (vector) means.  All summaries are plain
``groupBy`` aggregations, so Spark combines partial sums map-side before the
shuffle on ``(vessel_id, second)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.angles import bearing, signed_difference, wrap360
from keelson.functions.series import chunk_of, previous_row, running_count, running_last
from keelson.functions.text import plain_double
from keelson.operators.sentences import clock_column, decode_heading, decode_wind, field, kind_is
from keelson.session import checkpoint_root

DEFAULT_CHUNK_LINES = 1 << 20


def _window_end(ts_col: str, width_s: int) -> F.Column:
    """End of the half-open ``width_s`` window holding ``ts_col``."""
    return F.window(F.col(ts_col), f"{width_s} seconds").getField("end")


def heading_samples(sentences: DataFrame, feed: str | None = "gyro") -> DataFrame:
    """Accepted HDT sentences with a numeric heading and a receive time."""
    h = decode_heading(sentences)
    if feed is not None:
        h = h.where(F.col("feed") == feed)
    return h.where(F.col("heading_deg").isNotNull() & F.col("recv_ts").isNotNull())


def wind_samples(sentences: DataFrame, feed: str | None = "wind") -> DataFrame:
    """MWV sentences in knots with status A, numeric angle and speed, and a receive time."""
    src = sentences if feed is None else sentences.where(F.col("feed") == feed)
    return decode_wind(src).where(
        F.col("angle_deg").isNotNull()
        & F.col("speed_kn").isNotNull()
        & F.col("recv_ts").isNotNull()
    )


def heading_mean(samples: DataFrame, width_s: int = 1) -> DataFrame:
    """Count and circular mean heading per vessel and window, labelled by window end."""
    r = F.radians("heading_deg")
    return (
        samples.groupBy("vessel_id", _window_end("recv_ts", width_s).alias("ts"))
        .agg(
            F.count("*").cast("int").alias("n"),
            F.sum(F.sin(r)).alias("_e"),
            F.sum(F.cos(r)).alias("_n"),
        )
        .select("vessel_id", "ts", "n", bearing(F.col("_e"), F.col("_n")).alias("heading_deg"))
    )


def wind_vector_mean(samples: DataFrame, width_s: int = 1) -> DataFrame:
    """Count, speed-weighted direction and vector mean speed per vessel and window."""
    a = F.radians("angle_deg")
    s = F.col("speed_kn")
    return (
        samples.groupBy("vessel_id", _window_end("recv_ts", width_s).alias("ts"))
        .agg(
            F.count("*").cast("int").alias("n"),
            F.sum(s * F.sin(a)).alias("_e"),
            F.sum(s * F.cos(a)).alias("_n"),
        )
        .select(
            "vessel_id",
            "ts",
            "n",
            bearing(F.col("_e"), F.col("_n")).alias("angle_deg"),
            (F.hypot(F.col("_n"), F.col("_e")) / F.col("n")).alias("speed_kn"),
        )
    )


def wind_gust_summary(samples: DataFrame, width_s: int = 1) -> DataFrame:
    """Count, scalar mean and maximum speed, and vector direction per window."""
    a = F.radians("angle_deg")
    s = F.col("speed_kn")
    return (
        samples.groupBy("vessel_id", _window_end("recv_ts", width_s).alias("ts"))
        .agg(
            F.count("*").cast("int").alias("n"),
            F.avg(s).alias("mean_speed_kn"),
            F.max(s).alias("max_speed_kn"),
            F.sum(s * F.sin(a)).alias("_e"),
            F.sum(s * F.cos(a)).alias("_n"),
        )
        .select(
            "vessel_id",
            "ts",
            "n",
            "mean_speed_kn",
            "max_speed_kn",
            bearing(F.col("_e"), F.col("_n")).alias("dir_deg"),
        )
    )


def sentence_timing(framed: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Seconds since the previous line of the feed and since its previous accepted RMC."""
    keys = ["vessel_id", "feed"]
    chunk = chunk_of(F.col("seq"), chunk_lines)
    base = framed.select(
        "seq",
        "vessel_id",
        "feed",
        "recv_ts",
        F.when(
            F.col("reject_reason").isNull() & kind_is("RMC"), F.struct(F.col("recv_ts").alias("t"))
        ).alias("_rmc"),
    )
    with_prev = previous_row(base, keys, "seq", ["recv_ts"], chunk)
    with_rmc = running_last(with_prev, keys, "seq", ["_rmc"], chunk, inclusive=False)

    def secs(a, b):
        return (F.unix_micros(a) - F.unix_micros(b)) / 1e6

    return with_rmc.select(
        "seq",
        "vessel_id",
        "feed",
        secs(F.col("recv_ts"), F.col("prev_recv_ts")).alias("since_prev_s"),
        secs(F.col("recv_ts"), F.col("_rmc").getField("t")).alias("since_rmc_s"),
    )


def feed_outages(raw: DataFrame, timeout_s: float = 30.0, chunk_s: int = 86400) -> DataFrame:
    """Every silence longer than ``timeout_s`` between consecutive lines of a feed.

    Lines are ordered by receive time within ``(vessel_id, feed)``; the gap
    lookup is chunked by day of receive time, so no feed lands in one task.
    """
    lines = raw.where(F.col("recv_ts").isNotNull()).select(
        "vessel_id", "feed", "recv_ts", F.unix_micros("recv_ts").alias("_us")
    )
    chunk = chunk_of(F.col("_us"), chunk_s * 1_000_000)
    prev = previous_row(lines, ["vessel_id", "feed"], "_us", ["recv_ts"], chunk)
    gap = (F.unix_micros("recv_ts") - F.unix_micros("prev_recv_ts")) / 1e6
    return prev.where(gap > timeout_s).select(
        "vessel_id",
        "feed",
        F.col("prev_recv_ts").alias("gap_start"),
        F.col("recv_ts").alias("gap_end"),
        gap.alias("gap_s"),
    )


def joined_spans(spans: DataFrame, keys: list[str], timeout_s: float) -> DataFrame:
    """Join spans of ``keys`` (``first_ts`` to ``last_ts``) that lie at most ``timeout_s`` apart."""
    ordered = Window.partitionBy(*keys).orderBy("first_ts")
    before = F.max("last_ts").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    silent = F.unix_micros("first_ts") - F.unix_micros(before) > int(timeout_s * 1_000_000)
    marked = spans.withColumn("_new", F.when(silent, 1).otherwise(0))
    # The default frame counts rows of equal ``first_ts`` together, so ties share a number.
    return (
        marked.withColumn("_n", F.sum("_new").over(ordered))
        .groupBy(*keys, "_n")
        .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
        .drop("_n")
    )


def activity_spans(lines: DataFrame, timeout_s: float = 30.0) -> DataFrame:
    """Stretches in which a feed was never silent for longer than ``timeout_s``.

    Lines are joined within each hour first, so that no feed goes to one task;
    only the hourly spans meet per feed.  Spans of several batches can be joined again.
    """
    points = lines.where(F.col("recv_ts").isNotNull()).select(
        "vessel_id", "feed", F.date_trunc("hour", "recv_ts").alias("_hour"),
        F.col("recv_ts").alias("first_ts"), F.col("recv_ts").alias("last_ts"),
    )
    hourly = joined_spans(points, ["vessel_id", "feed", "_hour"], timeout_s).drop("_hour")
    return joined_spans(hourly, ["vessel_id", "feed"], timeout_s)


def feed_alarms(spans: DataFrame, timeout_s: float = 30.0) -> DataFrame:
    """One alarm per span that a silence followed; ``resumed_ts`` is NULL while it lasts.

    The clock is the newest receive time of all feeds, so a feed that never
    comes back is reported too.
    """
    feed = Window.partitionBy("vessel_id", "feed").orderBy("first_ts")
    clock = spans.agg(F.max("last_ts").alias("_clock"))
    staged = spans.withColumn("resumed_ts", F.lead("first_ts").over(feed)).crossJoin(clock)
    silence = F.unix_micros(F.coalesce("resumed_ts", "_clock")) - F.unix_micros("last_ts")
    alarm = F.timestamp_micros(F.unix_micros("last_ts") + int(timeout_s * 1_000_000))
    return staged.where(silence > int(timeout_s * 1_000_000)).select(
        "vessel_id", "feed", "last_ts", alarm.alias("alarm_ts"), "resumed_ts"
    )


def clock_offsets(sentences: DataFrame) -> DataFrame:
    """Receive time minus GPS time of clock sentences: range and exact median per vessel and hour."""
    offsets = sentences.where(kind_is("ZDA") & F.col("recv_ts").isNotNull()).select(
        "vessel_id",
        F.date_trunc("hour", "recv_ts").alias("hour_start"),
        (F.unix_micros("recv_ts") - F.unix_micros(clock_column())).alias("_us"),
    )
    return offsets.where(F.col("_us").isNotNull()).groupBy("vessel_id", "hour_start").agg(
        F.count("*").alias("n"),
        (F.min("_us") / 1e6).alias("min_offset_s"),
        (F.median("_us") / 1e6).alias("median_offset_s"),
        (F.max("_us") / 1e6).alias("max_offset_s"),
    )


def _burst_frame(sentences: DataFrame, feed: str, chunk_lines: int) -> DataFrame:
    """Accepted ZDA and numeric HDT lines of a feed with their burst position.

    ``burst`` counts ZDA lines strictly before each line, so the samples of a
    burst share it with the ZDA that closes them (which counts itself later).
    """
    chunk = chunk_of(F.col("seq"), chunk_lines)
    lines = sentences.where((F.col("feed") == feed) & kind_is("ZDA", "HDT")).select(
        "seq",
        "vessel_id",
        kind_is("ZDA").alias("_zda"),
        F.when(kind_is("ZDA"), clock_column()).alias("_clock"),
        F.when(kind_is("HDT"), plain_double(field(1))).alias("heading_deg"),
    )
    # The carries read these lines several times, so they are taken from the raw lines once.
    checkpoint_root(sentences.sparkSession)
    lines = lines.where(F.col("_zda") | F.col("heading_deg").isNotNull()).checkpoint()
    counted = running_count(lines, ["vessel_id"], "seq", "_zda", chunk, "_zdas")
    return counted.withColumn(
        "burst", F.col("_zdas") - F.when(F.col("_zda"), 1).otherwise(0)
    )


def heading_by_burst(
    sentences: DataFrame, feed: str = "capture", chunk_lines: int = DEFAULT_CHUNK_LINES
) -> DataFrame:
    """Heading statistics per burst closed by a ZDA: count, first, last, unwrapped mean."""
    frame = _burst_frame(sentences, feed, chunk_lines)
    samples = frame.where(~F.col("_zda"))
    stats = samples.groupBy("vessel_id", "burst").agg(
        F.count("*").cast("int").alias("n"),
        F.min_by("heading_deg", "seq").alias("first_deg"),
        F.max_by("heading_deg", "seq").alias("last_deg"),
    )
    # The unwrapped mean needs the first sample, so it is a second pass over the burst.
    unwrapped = samples.join(
        stats.select("vessel_id", "burst", "first_deg"), ["vessel_id", "burst"]
    ).groupBy("vessel_id", "burst").agg(
        F.avg(signed_difference(F.col("heading_deg"), F.col("first_deg"))).alias("_d")
    )
    closers = frame.where(F.col("_zda")).select(
        "vessel_id", "burst", F.col("seq").alias("zda_seq"), F.col("_clock").alias("ts")
    )
    return (
        closers.join(stats, ["vessel_id", "burst"])
        .join(unwrapped, ["vessel_id", "burst"])
        .select(
            "vessel_id",
            "zda_seq",
            "ts",
            "n",
            "first_deg",
            "last_deg",
            wrap360(F.col("first_deg") + F.col("_d")).alias("mean_deg"),
        )
    )


def stamp_burst_samples(
    sentences: DataFrame,
    feed: str = "capture",
    step_ms: int = 25,
    chunk_lines: int = DEFAULT_CHUNK_LINES,
) -> DataFrame:
    """Time each heading sample: the last ZDA clock plus ``step_ms`` per earlier sample."""
    frame = _burst_frame(sentences, feed, chunk_lines)
    chunk = chunk_of(F.col("seq"), chunk_lines)
    staged = frame.withColumn(
        "_last_zda", F.when(F.col("_zda"), F.struct(F.col("_clock").alias("t")))
    )
    carried = running_last(staged, ["vessel_id"], "seq", ["_last_zda"], chunk, inclusive=False)
    counted = running_count(
        carried.withColumn("_hdt", ~F.col("_zda")),
        ["vessel_id"],
        "seq",
        "_hdt",
        chunk,
        "_hdts",
    )
    # Samples before this one in the same burst: running HDT count minus the
    # count at the burst's opening ZDA, which is the same for the whole burst.
    w_open = counted.where(F.col("_zda")).select(
        "vessel_id", (F.col("burst") + 1).alias("burst"), F.col("_hdts").alias("_open")
    )
    samples = counted.where(~F.col("_zda")).join(w_open, ["vessel_id", "burst"], "left")
    k = F.col("_hdts") - F.coalesce(F.col("_open"), F.lit(0)) - 1
    stamp = F.timestamp_micros(
        F.unix_micros(F.col("_last_zda").getField("t")) + k * (step_ms * 1000)
    )
    return samples.select(
        "seq", "vessel_id", "heading_deg", stamp.alias("sample_ts")
    )
