"""Map requests: ship position, view boxes, point selection and sampling.

A map request names a vessel, a box (absolute, or relative to the ship), a
period, a parameter expression and a lag.  Many requests run in one job.
Range joins of boxes against points go through tiles of several sizes: each box
is exploded to the few tiles it covers at its own size, and the equi-join on
tile is followed by the exact inclusive bounds test.
"""

from __future__ import annotations

import contextlib
import math

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.series import chunk_of, running_count, running_last
from keelson.session import checkpoint_root

# Default half-size of a ship-relative box, degrees: latitude, longitude.
DEFAULT_HALF_LAT = 0.005
DEFAULT_HALF_LNG = 0.01
TILE_DEG = 0.01
VALUE_CEILING = 500.0
TRACK_POINTS = 65_000
JSON_POINTS = 20_000
BUDGET = 90_000
BUDGET_TARGET = 80_000
DAY_S = 86_400


def latest_state(nav: DataFrame, override: DataFrame | None = None) -> DataFrame:
    """Per vessel the newest stored row with a position (lowest ``rec_id`` on ties).

    An ``override`` row (same columns) for a vessel wins over any stored row.
    """
    cols = ["ts", "rec_id", "lat", "lng", "depth_m", "cog_true", "sog_kn"]
    rows = nav.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select(
        "vessel_id", *cols, F.lit(0).alias("_prio")
    )
    if override is not None:
        rows = rows.unionByName(override.select("vessel_id", *cols, F.lit(1).alias("_prio")))
    best = rows.groupBy("vessel_id").agg(
        F.max_by(
            F.struct(*[F.col(c) for c in cols]),
            F.struct(F.col("_prio"), F.col("ts"), -F.col("rec_id")),
        ).alias("_r")
    )
    return best.select("vessel_id", *[F.col("_r").getField(c).alias(c) for c in cols])


def position_as_of(
    requests: DataFrame,
    nav: DataFrame,
    at: str = "end_ts",
    fallback: bool = True,
    keys: tuple[str, ...] = ("map_id",),
) -> DataFrame:
    """For each probe (request), the vessel's newest positioned row at or before ``at``.

    An as-of join: probes are unioned into the vessel's rows in time order
    (rows before probes at equal time, lowest ``rec_id`` last) and the latest
    row is carried forward in day chunks.  Probes with a NULL time or no
    earlier row fall back to ``latest_state`` (``fallback`` true) when
    ``fallback`` is on.  ``keys`` identify a probe.
    """
    keys = list(keys)
    cols = ["rec_id", "ts", "lat", "lng", "depth_m"]
    key_types = {k: requests.schema[k].dataType for k in keys}
    rows = nav.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select(
        "vessel_id",
        *[F.lit(None).cast(key_types[k]).alias(k) for k in keys],
        F.lit(False).alias("_probe"),
        F.col("ts").alias("_t"),
        F.struct(
            F.unix_micros("ts").alias("t"), F.lit(0).alias("k"), (-F.col("rec_id")).alias("r")
        ).alias("_o"),
        F.struct(*[F.col(c) for c in cols]).alias("_row"),
    )
    probes = requests.where(F.col(at).isNotNull()).select(
        "vessel_id",
        *keys,
        F.lit(True).alias("_probe"),
        F.col(at).alias("_t"),
        F.struct(
            F.unix_micros(at).alias("t"), F.lit(1).alias("k"), F.lit(0).cast("long").alias("r")
        ).alias("_o"),
        F.lit(None).cast(rows.schema["_row"].dataType).alias("_row"),
    )
    both = rows.unionByName(probes)
    carried = running_last(
        both, ["vessel_id"], "_o", ["_row"], chunk_of(F.unix_seconds("_t"), DAY_S)
    )
    found = carried.where(F.col("_probe") & F.col("_row").isNotNull()).select(
        *keys, *[F.col("_row").getField(c).alias(c) for c in cols], F.lit(False).alias("fallback")
    )
    if not fallback:
        return found
    latest = latest_state(nav).select("vessel_id", *cols)
    missing = requests.select(*keys, "vessel_id").join(found.select(*keys), keys, "left_anti")
    fell = missing.join(latest, "vessel_id").select(*keys, *cols, F.lit(True).alias("fallback"))
    return found.unionByName(fell)


def resolve_boxes(requests: DataFrame, positions: DataFrame) -> DataFrame:
    """Absolute bounds of each request: ship-relative ('Rel') boxes are centred on the ship.

    Relative offsets default to -0.005, 0.005, -0.01, 0.01 degrees.  Requests
    with a NULL bound after this, or without a ship position, are dropped.
    """
    rel = F.col("mode") == "Rel"
    centre = positions.select("map_id", F.col("lat").alias("_clat"), F.col("lng").alias("_clng"))
    joined = requests.join(centre, "map_id", "left")
    clat = F.col("_clat").cast("double")
    clng = F.col("_clng").cast("double")
    box = joined.select(
        "*",
        F.when(rel, clat + F.coalesce("south", F.lit(-DEFAULT_HALF_LAT))).otherwise(F.col("south")).alias("_s"),
        F.when(rel, clat + F.coalesce("north", F.lit(DEFAULT_HALF_LAT))).otherwise(F.col("north")).alias("_n"),
        F.when(rel, clng + F.coalesce("west", F.lit(-DEFAULT_HALF_LNG))).otherwise(F.col("west")).alias("_w"),
        F.when(rel, clng + F.coalesce("east", F.lit(DEFAULT_HALF_LNG))).otherwise(F.col("east")).alias("_e"),
    )
    out = box.drop("south", "north", "west", "east", "_clat", "_clng")
    out = (
        out.withColumnRenamed("_s", "south")
        .withColumnRenamed("_n", "north")
        .withColumnRenamed("_w", "west")
        .withColumnRenamed("_e", "east")
    )
    return out.where(
        F.col("south").isNotNull()
        & F.col("north").isNotNull()
        & F.col("west").isNotNull()
        & F.col("east").isNotNull()
        & ~F.isnan("south") & ~F.isnan("north") & ~F.isnan("west") & ~F.isnan("east")
    )


def _tile(x: Column, tile_deg: float, level: Column) -> Column:
    return F.floor(x.cast("double") / (F.lit(tile_deg) * F.pow(F.lit(4.0), level))).cast("long")


def points_in_boxes(
    points: DataFrame, boxes: DataFrame, tile_deg: float = TILE_DEG, across: int = 4, on: tuple[str, ...] = ()
) -> DataFrame:
    """Range join: every (box, point) pair with the point inside the box, bounds inclusive.

    ``boxes`` carries ``map_id, south, north, west, east`` plus any payload;
    ``points`` carries ``lat, lng``.  Tiles come in sizes that grow fourfold; a box
    takes the smallest size at which it is at most ``across`` tiles long, so even
    one around the earth explodes to a handful.  Points are tagged with their
    tile of every size in use, a few at most, and the join itself is an equi-join
    (also on the ``on`` columns).
    """
    checkpoint_root(boxes.sparkSession)
    span = F.greatest(F.col("north") - F.col("south"), F.col("east") - F.col("west"))
    level = F.greatest(F.ceil(F.log(span / (across * tile_deg)) / math.log(4)), F.lit(0)).cast("int")
    sized = boxes.where("south <= north and west <= east").withColumn("_level", level).checkpoint()
    used = [r[0] for r in sized.select("_level").distinct().collect()] or [0]

    def tiles(low: str, high: str) -> Column:
        return F.explode(F.sequence(*(_tile(F.col(c), tile_deg, F.col("_level")) for c in (low, high))))

    covered = sized.withColumn("_ty", tiles("south", "north")).withColumn("_tx", tiles("west", "east"))
    placed = points.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()).withColumn("_level", F.explode(F.array(*map(F.lit, used))))
    placed = placed.withColumns({c: _tile(F.col(x), tile_deg, F.col("_level")) for c, x in (("_ty", "lat"), ("_tx", "lng"))})
    lat = F.col("lat").cast("double")
    lng = F.col("lng").cast("double")
    inside = (lat >= F.col("south")) & (lat <= F.col("north")) & (lng >= F.col("west")) & (lng <= F.col("east"))
    return covered.join(placed, ["_level", "_ty", "_tx", *on]).where(inside).drop("_level", "_ty", "_tx")


def points_in_view(boxes: DataFrame, soundings: DataFrame) -> DataFrame:
    """Per resolved box: the bounds and how many soundings (and chart soundings) lie inside."""
    b = boxes.select("map_id", "south", "north", "west", "east")
    inside = points_in_boxes(soundings.select("source", "lat", "lng"), b)
    counts = inside.groupBy("map_id").agg(
        F.count("*").alias("n"), F.count_if(F.col("source") == "chart").alias("n_chart")
    )
    return b.join(counts, "map_id", "left").select(
        "map_id",
        "south",
        "north",
        "west",
        "east",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("n_chart", F.lit(0)).cast("long").alias("n_chart"),
    )


def absolute_boxes(requests: DataFrame) -> DataFrame:
    """Requests not in ship-relative mode whose four bounds are given."""
    return requests.where(
        (F.col("mode") != "Rel")
        & F.col("south").isNotNull()
        & F.col("north").isNotNull()
        & F.col("west").isNotNull()
        & F.col("east").isNotNull()
        & ~F.isnan("south") & ~F.isnan("north") & ~F.isnan("west") & ~F.isnan("east")
    )


def in_period(ts: Column, start: Column, end: Column) -> Column:
    """start <= ts <= end, a NULL bound being unbounded."""
    return (start.isNull() | (ts >= start)) & (end.isNull() | (ts <= end))


def filter_region_period(requests: DataFrame, nav: DataFrame) -> DataFrame:
    """Per absolute request, the stored rows inside its box and period (repeats included)."""
    boxes = absolute_boxes(requests).select("map_id", "south", "north", "west", "east", "start_ts", "end_ts")
    inside = points_in_boxes(nav.select("rec_id", "ts", "lat", "lng"), boxes)
    return inside.where(in_period(F.col("ts"), F.col("start_ts"), F.col("end_ts"))).select("map_id", "rec_id")


def lag_correct(positions: DataFrame, readings: DataFrame, lag_s: int | str, value: str) -> DataFrame:
    """Pair each position at t with ``value`` read at exactly t + lag (equi-join on a shifted key).

    ``lag_s`` is a number of seconds or the name of a column of ``positions``.
    Positions without an exact later match are dropped.
    """
    lag = F.col(lag_s) if isinstance(lag_s, str) else F.lit(lag_s)
    shifted = positions.withColumn("_at", F.timestamp_seconds(F.unix_seconds("ts") + lag))
    later = readings.select("vessel_id", F.col("ts").alias("_at"), F.col(value).alias("value"))
    return shifted.join(later, ["vessel_id", "_at"]).drop("_at")


@contextlib.contextmanager
def lenient(spark: SparkSession):
    """Build expressions whose failures give NULL instead of an error (non-ANSI casts)."""
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def evaluate_parameters(rows: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every distinct trimmed parameter expression of ``requests`` evaluated over ``rows``.

    Returns ``rows`` with the array ``_values`` and, per ``map_id``, the place
    ``_nth`` of its own expression there.  The distinct expressions (a handful per
    job) are worked out once a row, however many maps show it, so only numbers
    have to travel to the maps.  An expression that does not analyse, or a value
    that cannot be computed, gives NULL.
    """
    spark = rows.sparkSession
    param = F.trim("param")
    params = sorted(r[0] for r in requests.where(param != "").select(param).distinct().collect())
    values = []
    with lenient(spark):
        probe = rows.limit(0)
        for p in params:
            try:
                value = F.expr(p).cast("double")
                probe.select(value)
            except AnalysisException:  # unparsable or unknown names
                value = F.lit(None).cast("double")
            values.append(value)
        out = rows.withColumn("_values", F.array(*values).cast("array<double>"))
    nth = F.array_position(F.array(*map(F.lit, params)).cast("array<string>"), param).cast("int") - 1
    return out, requests.select("map_id", nth.alias("_nth"))


def even_sample_ranks(rank: Column, n: Column, k: int) -> Column:
    """True when ``rank`` is one of 1 + floor(j (N-1)/(k-1)), j = 0..k-1 (or N <= k)."""
    r0 = rank - 1
    j = F.ceil(r0 * F.lit(k - 1) / (n - 1))
    hit = F.floor(j * (n - 1) / F.lit(k - 1)) == r0
    return (n <= k) | hit


def even_sample(df: DataFrame, keys: list[str], k: int, chunk_s: int = DAY_S) -> DataFrame:
    """Evenly spaced time sample of ``k`` rows per group, keeping the first and last.

    Ranks by ``ts`` come from a chunked running count, so a hot group is not
    ranked in a single task; group sizes come from one aggregation.
    """
    staged = df.withColumn("_one", F.lit(True)).withColumn("_o", F.unix_micros("ts"))
    ranked = running_count(staged, keys, "_o", "_one", chunk_of(F.unix_seconds("ts"), chunk_s), "rank")
    sizes = df.groupBy(*keys).agg(F.count("*").alias("_n"))
    return (
        ranked.join(F.broadcast(sizes), keys)
        .where(even_sample_ranks(F.col("rank"), F.col("_n"), k))
        .drop("_one", "_o", "_n")
    )


def decimate_to_budget(
    in_box: DataFrame,
    maps: DataFrame | None = None,
    budget: int = BUDGET,
    target: int = BUDGET_TARGET,
) -> DataFrame:
    """Per map, the id stride that brings its soundings under ``budget``.

    Strides floor(N/target) * 2^j are tried in order while they do not exceed
    N; chart rows always survive.  One aggregation gives N per map, and one
    more counts the survivors of every candidate stride at once.  Since the
    first stride b = floor(N/target) >= 1 gives N/b < 2 * target, a stride
    b * 2^j <= N needs 2^j < 2 * target, so j < log2(2 * target) + 1 covers
    every stride that can be tried.  Maps listed in ``maps`` (``map_id``)
    without any sounding get stride 1 and N = 0.
    """
    max_doublings = int(math.log2(2 * target)) + 1
    sizes = in_box.groupBy("map_id").agg(F.count("*").alias("n_in"))
    staged = in_box.join(sizes, "map_id").withColumn(
        "_base", F.greatest(F.floor(F.col("n_in") / F.lit(target)), F.lit(1)).cast("long")
    )
    chart = F.col("source") == "chart"
    ids = F.col("sounding_id")
    counts = [
        F.count_if(chart | (F.pmod(ids, F.col("_base") * F.lit(1 << j)) == 0)).alias(f"_c{j}")
        for j in range(max_doublings)
    ]
    agg = staged.groupBy("map_id", "n_in", "_base").agg(*counts)
    tried = F.array(
        *[
            F.struct((F.col("_base") * F.lit(1 << j)).alias("skip"), F.col(f"_c{j}").alias("kept"))
            for j in range(max_doublings)
        ]
    )
    cand = F.filter(tried, lambda s: s.getField("skip") <= F.col("n_in"))
    good = F.filter(cand, lambda s: s.getField("kept") < budget)
    pick = F.when(
        F.col("n_in") < budget,
        F.struct(F.lit(1).cast("long").alias("skip"), F.col("n_in").alias("kept")),
    ).otherwise(F.coalesce(F.get(good, 0), F.get(cand, F.size(cand) - 1)))
    out = agg.select(
        "map_id",
        "n_in",
        pick.getField("skip").alias("skip"),
        pick.getField("kept").cast("long").alias("n_kept"),
        (pick.getField("kept") < budget).alias("met"),
    )
    if maps is None:
        return out
    return maps.select("map_id").distinct().join(out, "map_id", "left").select(
        "map_id",
        F.coalesce("n_in", F.lit(0)).cast("long").alias("n_in"),
        F.coalesce("skip", F.lit(1)).cast("long").alias("skip"),
        F.coalesce("n_kept", F.lit(0)).cast("long").alias("n_kept"),
        F.coalesce("met", F.lit(True)).alias("met"),
    )


def map_extent(points: DataFrame) -> DataFrame:
    """Per map: coordinate and value ranges and the latitude-corrected aspect ratio."""
    lat = F.col("lat").cast("double")
    lng = F.col("lng").cast("double")
    ext = points.groupBy("map_id").agg(
        F.count("*").alias("n"),
        F.min(lat).alias("min_lat"),
        F.max(lat).alias("max_lat"),
        F.min(lng).alias("min_lng"),
        F.max(lng).alias("max_lng"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    dlat = F.col("max_lat") - F.col("min_lat")
    dlng = F.col("max_lng") - F.col("min_lng")
    mid = (F.col("min_lat") + F.col("max_lat")) / 2
    aspect = F.when((dlat == 0) | (dlng == 0), F.lit(1.0)).otherwise(dlng / dlat * F.cos(F.radians(mid)))
    return ext.select(
        "map_id", "n", "min_lat", "max_lat", "min_lng", "max_lng", "min_value", "max_value", aspect.alias("aspect")
    )


def bin_points(points: DataFrame, nx: int = 300, ny: int = 200) -> DataFrame:
    """Equal-width bins over each map's extent; centre, count and mean value per non-empty bin.

    The extents, one row per map, go to the points, which are summed up where they stand.
    """
    ext = F.broadcast(map_extent(points).select("map_id", "min_lat", "max_lat", "min_lng", "max_lng"))
    lat = F.col("lat").cast("double")
    lng = F.col("lng").cast("double")

    def index(x, lo, hi, size):
        rng = F.col(hi) - F.col(lo)
        raw = F.floor((x - F.col(lo)) / rng * size)
        return F.when(rng == 0, F.lit(0)).otherwise(F.least(raw, F.lit(size - 1))).cast("int")

    binned = points.join(ext, "map_id").select(
        "map_id",
        F.col("value").cast("double").alias("value"),
        index(lng, "min_lng", "max_lng", nx).alias("ix"),
        index(lat, "min_lat", "max_lat", ny).alias("iy"),
    )
    agg = binned.groupBy("map_id", "ix", "iy").agg(F.count("*").alias("n"), F.avg("value").alias("mean_value")).join(ext, "map_id")
    wlng = (F.col("max_lng") - F.col("min_lng")) / nx
    wlat = (F.col("max_lat") - F.col("min_lat")) / ny
    return agg.select(
        "map_id",
        "ix",
        "iy",
        (F.col("min_lng") + (F.col("ix") + 0.5) * wlng).alias("lng"),
        (F.col("min_lat") + (F.col("iy") + 0.5) * wlat).alias("lat"),
        "n",
        "mean_value",
    )
