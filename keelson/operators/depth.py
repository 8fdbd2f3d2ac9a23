"""Depth-series cleaning: the moving-mean gate, segments, derivatives, despiking.

The gate walks each vessel's seconds in time order and feeds on its own
verdicts, so no window frame can express it.  It runs per bounded chunk of
time with ``applyInPandas``; each chunk starts from an assumed entry state,
and chunks whose assumed state differs from their predecessor's exit state
are re-run until none differ.  That fixed point equals one sequential walk.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.series import chunk_of, next_row, previous_row, running_count
from keelson.operators.track import track_seconds
from keelson.session import checkpoint_root, stored

GATE_SLOTS = 8
EMPTY_STATE = ",".join([""] * GATE_SLOTS)

# Gate thresholds in centimetres: shallow limit, whole-number ceiling,
# whole-number tolerance and the keep window around the moving mean.
SHALLOW_CM = 200
WHOLE_BELOW_CM = 1000
WHOLE_TOLERANCE_CM = 50
KEEP_WITHIN_CM = 400


def encode_state(slots) -> str:
    """Gate state as text: eight comma-separated centimetre values, empty for a gap."""
    return ",".join("" if s is None else str(int(s)) for s in slots)


def decode_state(text: str | None) -> list:
    """Inverse of ``encode_state``; NULL means the empty starting state."""
    if not text:
        return [None] * GATE_SLOTS
    return [None if p == "" else int(p) for p in text.split(",")]


def gate_walk(depths_cm, state) -> tuple[list[str], list]:
    """Run the eight-slot gate over depths in centimetres (None for NULL).

    The first rule that holds applies: shallow (NULL or <= 2 m, push empty);
    integer (< 10 m, whole metres and more than 0.5 m off the mean, a missing
    mean counting as 0; push empty); seed (no mean yet; push); keep (within
    4 m of the mean; push); jump (push empty).  Comparisons are exact in
    integer centimetres.
    """
    slots = deque(state, maxlen=GATE_SLOTS)
    verdicts = []
    for d in depths_cm:
        vals = [s for s in slots if s is not None]
        k = len(vals)
        total = sum(vals)
        if d is None or d <= SHALLOW_CM:
            slots.append(None)
            verdicts.append("shallow")
        elif (
            d < WHOLE_BELOW_CM
            and d % 100 == 0
            and (abs(d * k - total) > WHOLE_TOLERANCE_CM * k if k else d > WHOLE_TOLERANCE_CM)
        ):
            slots.append(None)
            verdicts.append("integer")
        elif k == 0:
            slots.append(d)
            verdicts.append("seed")
        elif abs(d * k - total) < KEEP_WITHIN_CM * k:
            slots.append(d)
            verdicts.append("keep")
        else:
            slots.append(None)
            verdicts.append("jump")
    return verdicts, list(slots)


_GATE_OUT = T.StructType(
    [
        T.StructField("vessel_id", T.LongType()),
        T.StructField("_chunk", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("verdict", T.StringType()),
        T.StructField("exit_state", T.StringType()),
    ]
)


def _gate_chunk(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("ts", kind="stable")
    cents = [None if pd.isna(v) else int(v) for v in pdf["_cm"]]
    verdicts, state = gate_walk(cents, decode_state(pdf["entry_state"].iloc[0]))
    exit_col = [None] * len(pdf)
    exit_col[-1] = encode_state(state)
    return pd.DataFrame(
        {
            "vessel_id": pdf["vessel_id"].to_numpy(),
            "_chunk": pdf["_chunk"].to_numpy(),
            "ts": pdf["ts"].to_numpy(),
            "verdict": verdicts,
            "exit_state": exit_col,
        }
    )


def _run_gate(points: DataFrame, entries: DataFrame) -> DataFrame:
    staged = points.join(entries, ["vessel_id", "_chunk"])
    return (
        staged.select("vessel_id", "_chunk", "ts", "_cm", "entry_state")
        .groupBy("vessel_id", "_chunk")
        .applyInPandas(_gate_chunk, _GATE_OUT)
    )


def _proposed_entries(exits: DataFrame, initial: DataFrame | None) -> DataFrame:
    """Entry state of each chunk = exit state of the vessel's previous chunk."""
    w = Window.partitionBy("vessel_id").orderBy("_chunk")
    prop = exits.select(
        "vessel_id", "_chunk", F.lag("exit_state").over(w).alias("entry_state")
    )
    if initial is not None:
        prop = prop.join(
            initial.select("vessel_id", F.col("state").alias("_init")), "vessel_id", "left"
        ).select(
            "vessel_id",
            "_chunk",
            F.coalesce("entry_state", "_init", F.lit(EMPTY_STATE)).alias("entry_state"),
        )
    else:
        prop = prop.select(
            "vessel_id", "_chunk", F.coalesce("entry_state", F.lit(EMPTY_STATE)).alias("entry_state")
        )
    return prop


def in_gate_chunks(seconds: DataFrame, chunk_s: int = 3600) -> DataFrame:
    """Add the gate chunk and the depth in cm to rows that are one per second already."""
    return seconds.withColumn("_chunk", chunk_of(F.unix_seconds("ts"), chunk_s)).withColumn("_cm", (F.col("depth_m") * 100).cast("long"))


def gate_points(nav: DataFrame, chunk_s: int = 3600) -> DataFrame:
    """Stored seconds (lowest ``rec_id`` per second) with gate chunk and depth in cm."""
    return in_gate_chunks(track_seconds(nav.select("rec_id", "vessel_id", "ts", "depth_m", "lat", "lng")), chunk_s)


def gate_chunks(
    points: DataFrame,
    initial_state: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Gate verdicts of chunked points and every chunk's exit state, by fixed point.

    ``points`` come from ``gate_points``.  Round one runs every chunk from
    the empty state (the vessel's first chunk from ``initial_state``); each
    later round re-runs only chunks whose entry state, the exit state of the
    vessel's previous chunk, changed, until none does.  Returns ``(verdicts, chunk_exits)``:
    ``vessel_id, _chunk, ts, verdict`` and ``vessel_id, _chunk, exit_state``.
    """
    checkpoint_root(points.sparkSession)
    points = points.checkpoint()
    chunks = points.select("vessel_id", "_chunk").distinct()
    entries = chunks.withColumn("entry_state", F.lit(EMPTY_STATE))
    if initial_state is not None:
        first = chunks.groupBy("vessel_id").agg(F.min("_chunk").alias("_chunk"))
        seeded = first.join(
            initial_state.select("vessel_id", F.col("state").alias("entry_state")), "vessel_id"
        )
        entries = entries.join(seeded.select("vessel_id", "_chunk"), ["vessel_id", "_chunk"], "left_anti").unionByName(
            seeded
        )
    entries = entries.checkpoint()
    result = _run_gate(points, entries).checkpoint()
    while True:
        exits = result.where(F.col("exit_state").isNotNull()).select("vessel_id", "_chunk", "exit_state")
        proposed = _proposed_entries(exits, initial_state).checkpoint()
        changed = (
            proposed.alias("p")
            .join(entries.alias("e"), ["vessel_id", "_chunk"])
            .where(F.col("p.entry_state") != F.col("e.entry_state"))
            .select("vessel_id", "_chunk", F.col("p.entry_state").alias("entry_state"))
            .checkpoint()
        )
        if changed.isEmpty():
            break
        rerun = _run_gate(points, changed)
        result = (
            result.join(changed.select("vessel_id", "_chunk"), ["vessel_id", "_chunk"], "left_anti")
            .unionByName(rerun)
            .checkpoint()
        )
        entries = proposed
    verdicts = result.select("vessel_id", "_chunk", "ts", "verdict")
    chunk_exits = result.where(F.col("exit_state").isNotNull()).select("vessel_id", "_chunk", "exit_state")
    return verdicts, chunk_exits


def rewalk_gate(points: DataFrame, touched: DataFrame, known: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Gate only the chunks that changed rows can affect.

    ``points`` come from ``gate_points`` and hold all rows so far; ``touched``
    (``vessel_id, _chunk``) names the chunks with new rows; ``known`` has every
    earlier chunk's ``entry_state`` and ``exit_state``.  Touched chunks are walked
    from the exit of the chunk before; a later chunk follows only if it was
    entered with another state, so the walk ends where states agree again.
    Returns verdicts and states of the walked chunks.
    """
    checkpoint_root(points.sparkSession)
    key = ["vessel_id", "_chunk"]
    states = touched.select(*key, F.lit(None).cast("string").alias("entry_state"), F.lit(None).cast("string").alias("exit_state"))
    if known is not None:
        of_vessels = known.join(touched.select("vessel_id").distinct(), "vessel_id", "left_semi").join(touched, key, "left_anti")
        states = states.unionByName(of_vessels.select(*states.columns))
    states, walked = states.checkpoint(), None
    before = F.lag("exit_state").over(Window.partitionBy("vessel_id").orderBy("_chunk"))
    while True:
        proposed = states.select(*key, "entry_state", F.coalesce(before, F.lit(EMPTY_STATE)).alias("_entry"))
        todo = proposed.where(~F.col("_entry").eqNullSafe(F.col("entry_state"))).select(*key, F.col("_entry").alias("entry_state")).checkpoint()
        if todo.isEmpty():
            break
        result = _run_gate(points, todo).checkpoint()
        walked = result if walked is None else walked.join(todo, key, "left_anti").unionByName(result)
        exits = result.where(F.col("exit_state").isNotNull()).select(*key, "exit_state")
        states = states.join(todo, key, "left_anti").unionByName(todo.join(exits, key)).checkpoint()
    if walked is None:
        walked = _run_gate(points, todo)
    return walked.select(*key, "ts", "verdict"), states.join(walked.select(*key).distinct(), key, "left_semi")


def clean_depth(
    nav: DataFrame,
    initial_state: DataFrame | None = None,
    chunk_s: int = 3600,
) -> tuple[DataFrame, DataFrame]:
    """Gate verdict for every stored second, and the exit state per vessel.

    ``initial_state(vessel_id, state)`` continues a previous run; vessels
    without one start empty.  Returns ``(verdicts, exit_states)`` where
    verdicts has ``vessel_id, ts, rec_id, depth_m, lat, lng, verdict``.
    """
    points = gate_points(nav, chunk_s)
    verdicts, chunk_exits = gate_chunks(points, initial_state)
    joined = points.join(verdicts.select("vessel_id", "ts", "verdict"), ["vessel_id", "ts"]).select(
        "vessel_id", "ts", "rec_id", "depth_m", "lat", "lng", "verdict"
    )
    exit_states = chunk_exits.groupBy("vessel_id").agg(F.max_by("exit_state", "_chunk").alias("state"))
    return joined, exit_states


def kept_soundings(verdicts: DataFrame) -> DataFrame:
    """Rows the gate keeps: the clean soundings."""
    return verdicts.where(F.col("verdict") == "keep").select(
        "vessel_id", "ts", "rec_id", "lat", "lng", "depth_m"
    )


def depth_points(nav: DataFrame) -> DataFrame:
    """Stored seconds with a depth reading: the input of the segment operators."""
    return track_seconds(nav.select("rec_id", "vessel_id", "ts", "depth_m")).where(
        F.col("depth_m").isNotNull()
    )


def segment_track(points: DataFrame, gap_s: int = 5, chunk_s: int = 86400) -> DataFrame:
    """Number continuous segments per vessel; a gap over ``gap_s`` starts a new one."""
    staged = points.withColumn("_t", F.unix_seconds("ts"))
    chunk = chunk_of(F.col("_t"), chunk_s)
    prev = previous_row(staged, ["vessel_id"], "_t", ["_t"], chunk)
    flagged = prev.withColumn(
        "_break", F.col("prev__t").isNotNull() & ((F.col("_t") - F.col("prev__t")) > gap_s)
    )
    counted = running_count(flagged, ["vessel_id"], "_t", "_break", chunk, "_breaks")
    return counted.withColumn("segment_no", F.col("_breaks") + 1).drop(
        "_break", "_breaks", "prev__t", "_t"
    )


def depth_derivatives(segments: DataFrame, chunk_s: int = 86400) -> DataFrame:
    """Slope and curvature of depth on uneven spacing, within each segment."""
    staged = segments.withColumn("_t", F.unix_seconds("ts").cast("double")).withColumn(
        "_d", F.col("depth_m").cast("double")
    )
    chunk = chunk_of(F.col("_t").cast("long"), chunk_s)
    one = next_row(staged, ["vessel_id"], "_t", ["_t", "_d", "segment_no"], chunk, "n1")
    two = next_row(one, ["vessel_id"], "_t", ["n1_t", "n1_d", "n1segment_no"], chunk, "n2")
    same1 = F.col("n1segment_no") == F.col("segment_no")
    same2 = same1 & (F.col("n2n1segment_no") == F.col("segment_no"))
    slope = F.when(same1, (F.col("n1_d") - F.col("_d")) / (F.col("n1_t") - F.col("_t")))
    slope_next = (F.col("n2n1_d") - F.col("n1_d")) / (F.col("n2n1_t") - F.col("n1_t"))
    curvature = F.when(
        same2, (slope_next - slope) / ((F.col("n2n1_t") - F.col("_t")) / 2.0)
    )
    return two.select(
        "vessel_id", "ts", "segment_no", slope.alias("slope"), curvature.alias("curvature")
    )


def _despike_round(points: DataFrame, k: float, floor: float, chunk_s: int) -> DataFrame:
    """One removal round over every segment: the points each segment drops.

    Curvature needs each point's next two points in the segment, found with
    chunked lookups; the segment's curvature mean, sample deviation and mean
    depth come from one aggregation.  Each flagged point i marks whichever of
    i, i+1, i+2 lies farthest from the mean depth (the earliest on a tie).
    Returns ``vessel_id, segment_no, _us`` (time in microseconds) of the marked points.
    """
    seg = ["vessel_id", "segment_no"]
    chunk = chunk_of(F.col("_us"), chunk_s * 1_000_000)
    one = next_row(points, seg, "_us", ["_us", "_d"], chunk, "n1")
    two = next_row(one, seg, "_us", ["n1_us", "n1_d"], chunk, "n2")
    u0, u1, u2 = F.col("_us"), F.col("n1_us"), F.col("n2n1_us")
    t0, t1, t2 = (u.cast("double") / 1e6 for u in (u0, u1, u2))
    d0, d1, d2 = F.col("_d"), F.col("n1_d"), F.col("n2n1_d")
    s0 = (d1 - d0) / (t1 - t0)
    s1 = (d2 - d1) / (t2 - t1)
    curved = two.withColumn("_c", (s1 - s0) / ((t2 - t0) / 2.0))
    stats = curved.groupBy(*seg).agg(
        F.count("*").alias("_n"),
        F.avg("_d").alias("_centre"),
        F.avg("_c").alias("_mc"),
        F.stddev_samp("_c").alias("_sc"),
    )
    judged = curved.join(stats.where(F.col("_n") > 4), seg)
    flagged = judged.where(
        F.col("_c").isNotNull()
        & (F.abs(F.col("_c") - F.col("_mc")) > F.greatest(F.lit(k) * F.col("_sc"), F.lit(floor)))
    )
    # Farthest from the mean depth first, then the earliest time.
    trio = F.array(
        *[
            F.struct(F.abs(d - F.col("_centre")).alias("dev"), (-u).alias("neg_us"), u.alias("us"))
            for u, d in ((u0, d0), (u1, d1), (u2, d2))
        ]
    )
    return flagged.select(*seg, F.array_max(trio).getField("us").alias("_us")).distinct()


def despike(segments: DataFrame, k: float = 2.0, floor: float = 20.0, chunk_s: int = 86400) -> DataFrame:
    """Points left after repeated curvature outlier removal within each segment.

    While a segment has more than 4 points: curvature c from its current
    points; flag i where |c_i - mean c| > max(k sd(c), floor), sd the sample
    deviation; of points i..i+2 remove the one farthest from the mean depth
    (earliest on a tie), all flagged at once; stop when nothing is flagged.
    Every round is a DataFrame job over the segments that still change, so a
    segment of any length spreads over many tasks.
    """
    checkpoint_root(segments.sparkSession)
    seg = ["vessel_id", "segment_no"]
    active = segments.select(
        *seg, "ts", "depth_m",
        F.unix_micros("ts").alias("_us"),
        F.col("depth_m").cast("double").alias("_d"),
    ).checkpoint()
    settled = None
    while True:
        marked = _despike_round(active.select(*seg, "_us", "_d"), k, floor, chunk_s).checkpoint()
        if marked.isEmpty():
            break
        moving = marked.select(*seg).distinct()
        done = active.join(moving, seg, "left_anti")
        settled = done if settled is None else settled.unionByName(done)
        active = (
            active.join(moving, seg, "left_semi")
            .join(marked, [*seg, "_us"], "left_anti")
            .checkpoint()
        )
    kept = active if settled is None else settled.unionByName(active)
    return kept.select("vessel_id", "ts", "segment_no", "depth_m")


_SEG_OUT = T.StructType(
    [
        T.StructField("vessel_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("segment_no", T.LongType()),
        T.StructField("_d", T.DoubleType()),
    ]
)


def thin_arrays(d: np.ndarray, min_step: float = 0.4) -> np.ndarray:
    """Indices kept after repeatedly deleting the middle interior point of flat runs.

    A run is a maximal stretch of consecutive steps smaller than ``min_step``;
    a run of m >= 2 steps has interior points, and its middle one (position
    m // 2 within the run) is deleted.  Repeat until no run has interior points.

    Runs never join, so each is worked off alone.  The next middle is always a
    neighbour of the point just deleted; only where a deletion leaves a large
    step does the run fall into two halves, whose middles are looked up anew.
    """
    d = d.astype(float)
    after, before = np.arange(1, len(d) + 1), np.arange(-1, len(d) - 1)
    kept = np.ones(len(d), dtype=bool)
    large = np.flatnonzero(np.abs(np.diff(d)) >= min_step)
    starts = np.concatenate(([0], large + 1))
    runs = [(int(a), int(b - a)) for a, b in zip(starts, [*large, len(d) - 1])]
    while runs:
        first, steps = runs.pop()
        if steps < 2:
            continue
        middle = first
        for _ in range(steps // 2):
            middle = after[middle]
        while steps >= 2:
            kept[middle] = False
            left, right = before[middle], after[middle]
            after[left], before[right] = right, left
            if abs(d[right] - d[left]) >= min_step:
                runs += [(first, steps // 2 - 1), (int(right), steps - steps // 2 - 1)]
                break
            middle = left if steps % 2 == 0 else right
            steps -= 1
    return np.flatnonzero(kept)


def _thin_group(pdf: pd.DataFrame, min_step: float) -> pd.DataFrame:
    pdf = pdf.sort_values("ts", kind="stable").reset_index(drop=True)
    keep = thin_arrays(pdf["_d"].to_numpy(), min_step)
    return pdf.iloc[keep][["vessel_id", "ts", "segment_no", "_d"]]


RUNS_PER_GROUP = 500


def thin_flat_runs(segments: DataFrame, min_step: float = 0.4, chunk_s: int = 86400) -> DataFrame:
    """Points left after thinning runs of near-equal depth steps.

    A step of ``min_step`` or more ends a run, and runs on either side of it
    never affect each other.  Runs are numbered by counting the large steps
    before them, and ``RUNS_PER_GROUP`` successive whole runs share a pandas
    group.  ``chunk_s`` only spreads the counting.
    """
    seg = ["vessel_id", "segment_no"]
    staged = segments.select(*seg, "ts", F.col("depth_m").cast("double").alias("_d"), F.unix_micros("ts").alias("_us"))
    chunk = chunk_of(F.col("_us"), chunk_s * 1_000_000)
    stepped = next_row(staged, seg, "_us", ["_d"], chunk, "n1").withColumn(
        "_ends", F.coalesce(F.abs(F.col("n1_d") - F.col("_d")) >= min_step, F.lit(False))
    )
    numbered = running_count(stepped, seg, "_us", "_ends", chunk, "_run").withColumn(
        "_run", F.floor((F.col("_run") - F.col("_ends").cast("long")) / RUNS_PER_GROUP)
    )
    out = numbered.select(*seg, "ts", "_d", "_run").groupBy(*seg, "_run").applyInPandas(
        lambda p: _thin_group(p, min_step), _SEG_OUT
    )
    return out.select(
        "vessel_id", "ts", "segment_no", F.col("_d").cast("decimal(6,2)").alias("depth_m")
    )


def trim_outliers(rows: DataFrame, keys: list[str], value: str, k: float = 10.0, passes: int = 10) -> DataFrame:
    """Drop rows more than ``k`` sample deviations from the mean of their group, repeatedly.

    Rows are stored once and stay in place; each pass sends them their group's limits.  The
    loop ends early once a pass drops nothing.  Rows without a value go.
    """
    checkpoint_root(rows.sparkSession)
    rows = stored(rows, "values")
    inside = F.col(value).cast("double").between(F.col("_low"), F.col("_high"))
    limits = rows.select(*keys).distinct().select(
        *keys, F.lit(float("-inf")).alias("_low"), F.lit(float("inf")).alias("_high")
    )
    before = None
    for _ in range(passes):
        d = F.col(value).cast("double")
        stats = rows.join(F.broadcast(limits), keys).where(inside).groupBy(*keys, "_low", "_high").agg(
            F.avg(d).alias("_m"), F.stddev_samp(d).alias("_sd"), F.count("*").alias("_n")
        )
        # Groups without a spread keep the limits they have.
        reach = F.when(F.col("_sd") > 0, k * F.col("_sd"))
        stats = stats.select(
            *keys, F.greatest("_low", F.col("_m") - reach).alias("_low"), F.least("_high", F.col("_m") + reach).alias("_high"), "_n"
        ).checkpoint()
        limits, n = stats.drop("_n"), stats.agg(F.sum("_n")).first()[0]
        if n == before:
            break
        before = n
    return rows.join(F.broadcast(limits), keys).where(inside).select(*rows.columns)


def sigma_trim(values: DataFrame, k: float = 10.0, passes: int = 10) -> DataFrame:
    """Drop depths more than ``k`` sample deviations from their vessel-day mean, repeatedly."""
    days = values.select("vessel_id", "ts", "depth_m", F.to_date("ts").alias("_day"))
    return trim_outliers(days, ["vessel_id", "_day"], "depth_m", k, passes).drop("_day")
