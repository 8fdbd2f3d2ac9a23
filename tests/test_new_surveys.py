"""Unsounded areas, cruise lines and late rows, each against a plain version on small rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import pytest

from keelson.operators import areas, depth, lines
from keelson.plans import corrections
from keelson.sources import store

NAV = "rec_id long, vessel_id long, ts timestamp, lat decimal(10,7), lng decimal(10,7), depth_m decimal(6,2)"
START = dt.datetime(2024, 5, 1, 23, 50, tzinfo=dt.timezone.utc)


def flood(cells: dict) -> set:
    """Areas of ``{(iy, ix): least depth}``, cell by cell."""
    left, out = dict(cells), set()
    while left:
        todo, area = [min(left)], {}
        while todo:
            y, x = todo.pop()
            if (y, x) in left:
                area[y, x] = left.pop((y, x))
                todo += [(y + 1, x), (y - 1, x), (y, x + 1), (y, x - 1)]
        low, xs = min(area), [x for _, x in area]
        out.add((*low, len(area), max(y for y, _ in area), min(xs), max(xs), min(area.values())))
    return out


@pytest.mark.parametrize("tile", [2, 256])
def test_areas_of_any_shape(spark, monkeypatch, tile):
    monkeypatch.setattr(areas, "TILE_CELLS", tile)
    drawing = [
        "#######..#",
        "......#.#.",
        "#####.#..#",
        "#...#.#.##",
        "#.#.#.#.#.",
        "#.###.#.##",
        "#.....#..#",
        "#######.#.",
    ]
    cells = {(y - 4, x - 5): Decimal(10 + (7 * x + 3 * y) % 11) for y, row in enumerate(drawing) for x, c in enumerate(row) if c == "#"}
    rows = [("chart", Decimal(y) / 200, Decimal(x) / 200, d) for (y, x), d in cells.items()]
    rows += [("chart", Decimal(y) / 200, Decimal(x) / 200, d + 5) for (y, x), d in cells.items()]
    # A sounded cell splits an area; rows without depth count for nothing.
    rows += [("vessel", Decimal(-4) / 200, Decimal(-2) / 200, Decimal(3)), ("vessel", Decimal(-4) / 200, Decimal(-1) / 200, None)]
    del cells[-4, -2]
    soundings = spark.createDataFrame(rows, "source string, lat decimal(10,7), lng decimal(10,7), depth_m decimal(6,2)")
    assert {tuple(r) for r in areas.unsurveyed_areas(soundings).collect()} == flood(cells)
    assert areas.unsurveyed_areas(soundings.limit(0)).count() == 0


def plain_line(points: list, tolerance: float) -> list:
    """Corners of ``(s, lat, lng)`` points by direct recursion."""
    shrink = math.cos(math.radians(points[0][1]))
    metre = math.radians(1) * 6_371_000
    flat = [(lng * shrink * metre, lat * metre) for _, lat, lng in points]

    def off(p, a, b):
        (ax, ay), (bx, by), (px, py) = a, b, p
        length = (bx - ax) ** 2 + (by - ay) ** 2
        t = 0 if length == 0 else min(1, max(0, ((px - ax) * (bx - ax) + (py - ay) * (by - ay)) / length))
        return math.hypot(px - ax - t * (bx - ax), py - ay - t * (by - ay))

    keep, spans = {0, len(points) - 1}, [(0, len(points) - 1)]
    while spans:
        a, b = spans.pop()
        far = max(range(a + 1, b), key=lambda i: (round(off(flat[i], flat[a], flat[b]), 6), -i), default=None)
        if far is not None and off(flat[far], flat[a], flat[b]) > tolerance:
            keep.add(far)
            spans += [(a, far), (far, b)]
    return [points[i][0] for i in sorted(keep)]


@pytest.mark.parametrize("span_points", [7, 50_000])
def test_cruise_lines_follow_the_track(spark, span_points):
    rows, want = [], {}
    for vessel, n in ((1, 400), (2, 1), (3, 2), (4, 0)):
        points = []
        for i in range(n):
            lat = round(43 + 0.002 * math.sin(i / 23) + 0.00003 * math.sin(i * 1.7), 7)
            lng = round(-87 + 0.00005 * i * math.cos(i / 90), 7)
            points.append((i, lat, lng))
            rows.append((len(rows), vessel, START + dt.timedelta(seconds=i), Decimal(str(lat)), Decimal(str(lng)), None))
        # Rows without a position, and a second stored again elsewhere, change nothing.
        rows.append((len(rows), vessel, START + dt.timedelta(seconds=n), None, Decimal(1), None))
        if n:
            rows.append((len(rows), vessel, START, Decimal(1), Decimal(1), None))
            want[vessel] = plain_line(points, 10)
    got = {}
    line = lines.cruise_lines(spark.createDataFrame(rows, NAV), span_points=span_points)
    for r in line.select("*", ((line.ts.cast("long")) - int(START.timestamp())).alias("s")).orderBy("vessel_id", "point_no").collect():
        assert r.point_no == len(got.setdefault(r.vessel_id, []))
        got[r.vessel_id].append(r.s)
    assert got == want and len(want[1]) > 10


def test_late_rows_amend_stored_soundings(spark, tmp_path, monkeypatch):
    out = str(tmp_path / "soundings")
    rows = [
        (1000 * v + i, v, START + dt.timedelta(seconds=40 * i), Decimal("43.1"), None, Decimal(str(round(12 + 3 * math.sin(i / 5) + (9 if i % 17 < 3 else 0), 2))))
        for v in (1, 2)
        for i in range(200)
    ]
    late = {i for i in range(400) if i % 31 in (4, 5, 6, 7, 8, 9, 10, 11)} | set(range(60, 75))
    nav = spark.createDataFrame([r for i, r in enumerate(rows) if i not in late], NAV)
    missed = spark.createDataFrame([r for i, r in enumerate(rows) if i in late] + [(9999, 1, START, None, None, Decimal(50))], NAV)

    def soundings() -> set:
        return {tuple(r) for r in corrections.stored_soundings(spark, out).collect()}

    def one_run(df) -> set:
        kept = depth.kept_soundings(depth.clean_depth(df)[0])
        return {tuple(r) for r in kept.select("vessel_id", "ts", "lat", "lng", "depth_m").collect()}

    assert corrections.amend_soundings(nav, out, 0).count() == len(soundings())
    before = soundings()
    assert before == one_run(nav)

    # A run that stops before the stored rows are replaced is repeated with the same number.
    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(corrections.store, "replace_rows", stop)
        with pytest.raises(RuntimeError):
            corrections.amend_soundings(missed, out, 1)
    assert soundings() == before
    changes = corrections.amend_soundings(missed, out, 1).collect()
    after = soundings()
    assert after == one_run(nav.unionByName(missed))
    assert {(r.vessel_id, r.ts, r.lat, r.lng, r.depth_m) for r in changes if r.action == "added"} == after - before
    assert {(r.vessel_id, r.ts, r.lat, r.lng, r.depth_m) for r in changes if r.action == "removed"} == before - after != set()
    assert corrections.amend_soundings(missed, out, 2).count() == 0
    assert soundings() == after


def test_merged_batches_leave_the_grid_as_it_is(spark, tmp_path):
    path = str(tmp_path / "grid")
    rows = spark.createDataFrame(
        [(START + dt.timedelta(hours=i), Decimal(i % 4) / 1000, Decimal(1), Decimal(i)) for i in range(1, 13)],
        "ts timestamp, lat decimal(10,7), lng decimal(10,7), depth_m decimal(6,2)",
    )
    for batch in range(5):
        part = rows.where(f"cast(depth_m as int) % 5 = {batch}")
        assert store.maintain_grid(part, path, str(batch), merge_after=2)
        assert not store.maintain_grid(part, path, str(batch), merge_after=2)
    assert os.path.isdir(os.path.join(path, "merged"))
    once = str(tmp_path / "once")
    store.maintain_grid(rows, once, "all")
    assert {tuple(r) for r in store.read_grid(spark, path).collect()} == {tuple(r) for r in store.read_grid(spark, once).collect()}
