"""Cruise tracks as lines with few points, for maps of years of sailing.

A line starts as the straight way from a cruise's first to its last point.  The
logged point farthest from it becomes a corner while it lies more than the
tolerance away, and both halves go on alone.  Spans with few points are
finished in one task each; longer ones are split by aggregation first, so a
vessel that logs for months without a break is no special case.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.series import chunk_of, running_count
from keelson.operators.cruises import DAY_S, EARTH_RADIUS_KM, cruise_seconds
from keelson.operators.track import track_seconds
from keelson.session import checkpoint_root

TOLERANCE_M = 10.0
SPAN_POINTS = 50_000

_CRUISE = ["vessel_id", "cruise_s"]
# A point: epoch second, metres east and north, and its stored position in 1e-7 degrees.
_POINT = ["s", "x", "y", "lat7", "lng7"]


def _off_line(p: Column, a: Column, b: Column) -> Column:
    """Distance in metres of a point from the segment between two others."""
    dx, dy, px, py = b["x"] - a["x"], b["y"] - a["y"], p["x"] - a["x"], p["y"] - a["y"]
    length = dx * dx + dy * dy
    along = F.when(length > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), (px * dx + py * dy) / length))).otherwise(0.0)
    ex, ey = px - along * dx, py - along * dy
    return F.sqrt(ex * ex + ey * ey)


def corners(x: np.ndarray, y: np.ndarray, tolerance: float) -> np.ndarray:
    """Which points of one span stay, its ends included; the earliest of equally far points is taken."""
    keep = np.zeros(len(x), dtype=bool)
    keep[[0, -1]] = True
    spans = [(0, len(x) - 1)]
    while spans:
        a, b = spans.pop()
        if b - a < 2:
            continue
        dx, dy, px, py = x[b] - x[a], y[b] - y[a], x[a + 1 : b] - x[a], y[a + 1 : b] - y[a]
        length = dx * dx + dy * dy
        along = np.clip((px * dx + py * dy) / length, 0.0, 1.0) if length > 0 else 0.0
        ex, ey = px - along * dx, py - along * dy
        off = np.sqrt(ex * ex + ey * ey)
        far = int(off.argmax())
        if off[far] > tolerance:
            keep[a + 1 + far] = True
            spans += [(a, a + 1 + far), (a + 1 + far, b)]
    return keep


def cruise_lines(nav: DataFrame, tolerance_m: float = TOLERANCE_M, span_points: int = SPAN_POINTS) -> DataFrame:
    """Corner points of every cruise's line; no logged position is farther than ``tolerance_m`` from it.

    Distances are planar: degrees of longitude shrink by the cosine of the
    cruise's first latitude.  Rows without a position only take part in telling
    cruises apart.
    """
    checkpoint_root(nav.sparkSession)
    seconds = track_seconds(nav.select("rec_id", "vessel_id", "ts", "lat", "lng"))
    logged = cruise_seconds(seconds.select("vessel_id", "lat", "lng", F.unix_seconds("ts").alias("s")))
    placed = logged.where("lat is not null and lng is not null").select(
        *_CRUISE, "s", *((F.col(c) * 10_000_000).cast("long").alias(f"{c}7") for c in ("lat", "lng"))
    )
    metres = EARTH_RADIUS_KM * 1000 * np.pi / 180 / 1e7
    first = placed.groupBy(*_CRUISE).agg(F.cos(F.radians(F.min_by("lat7", "s") / 1e7)).alias("_shrink"))
    flat = placed.join(first, _CRUISE).select(
        *_CRUISE,
        F.struct("s", (F.col("lng7") * F.lit(metres) * F.col("_shrink")).alias("x"), (F.col("lat7") * F.lit(metres)).alias("y"), "lat7", "lng7").alias("p"),
    ).checkpoint()
    ends = flat.groupBy(*_CRUISE).agg(F.min("p").alias("a"), F.max("p").alias("b")).checkpoint()
    kept = ends.select(*_CRUISE, F.explode(F.array_distinct(F.array("a", "b"))).alias("p"))
    spans = flat.join(ends, _CRUISE).where("p.s > a.s and p.s < b.s")

    span, small = [*_CRUISE, "_from"], None
    while True:
        open_spans = spans.withColumn("_from", F.col("a.s"))
        off = _off_line(F.col("p"), F.col("a"), F.col("b"))
        farthest = open_spans.groupBy(*span).agg(
            F.count("*").alias("_n"), F.max(F.struct(off.alias("off"), (-F.col("p.s")).alias("early"), "p")).alias("_far")
        ).checkpoint()
        short = open_spans.join(farthest.where((F.col("_n") <= span_points) & (F.col("_far.off") > tolerance_m)).select(*span), span, "left_semi")
        small = short if small is None else small.unionByName(short)
        cut = farthest.where((F.col("_n") > span_points) & (F.col("_far.off") > tolerance_m)).select(*span, F.col("_far.p").alias("c"))
        if cut.isEmpty():
            break
        kept = kept.unionByName(cut.select(*_CRUISE, F.col("c").alias("p")))
        before = F.col("p.s") < F.col("c.s")
        spans = open_spans.join(cut, span).where("p.s != c.s").select(
            *_CRUISE, "p", F.when(before, F.col("a")).otherwise(F.col("c")).alias("a"), F.when(before, F.col("c")).otherwise(F.col("b")).alias("b")
        ).checkpoint()

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("s")
        ends = pdf.iloc[0]
        x, y = (np.concatenate([[ends[f"a{c}"]], pdf[c].to_numpy(), [ends[f"b{c}"]]]) for c in "xy")
        return pdf.loc[corners(x, y, tolerance_m)[1:-1], [*_CRUISE, *_POINT]]

    flat_span = [*span, "p.*", *(F.col(f"{e}.{c}").alias(f"{e}{c}") for e in "ab" for c in "xy")]
    bends = small.select(*flat_span).groupBy(*span).applyInPandas(
        finish, "vessel_id long, cruise_s long, s long, x double, y double, lat7 long, lng7 long"
    )
    line = kept.select(*_CRUISE, "p.*").unionByName(bends).withColumn("_one", F.lit(True)).checkpoint()
    numbered = running_count(line, _CRUISE, "s", "_one", chunk_of(F.col("s"), DAY_S), "_n")
    return numbered.select(
        "vessel_id",
        F.timestamp_seconds("cruise_s").alias("cruise_start"),
        (F.col("_n") - 1).alias("point_no"),
        F.timestamp_seconds("s").alias("ts"),
        *((F.col(f"{c}7").cast("decimal(18,0)") / 10_000_000).cast("decimal(10,7)").alias(c) for c in ("lat", "lng")),
    )
