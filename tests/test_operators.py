"""Operators on small hand-built rows, including malformed and edge-case rows."""

from __future__ import annotations

import datetime as dt
import random
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.functions.text import xor_of_chars
from keelson.operators import depth as D
from keelson.plans import jobs
from keelson.sources import store
from keelson.operators import maps as M
from keelson.operators import sensors
from keelson.operators import sentences as S
from keelson.operators import summaries as SU

UTC = dt.timezone.utc


def checksum(body: str) -> str:
    return f"{reduce(lambda a, c: a ^ ord(c), body, 0):02X}"


def sentence(body: str) -> str:
    return f"${body}*{checksum(body)}"


def t(seconds: float) -> dt.datetime:
    return dt.datetime(2024, 5, 1, 12, 0, 0, tzinfo=UTC) + dt.timedelta(seconds=seconds)


def raw_lines(spark, lines, feed="nav"):
    rows = [(i + 1, 1, feed, t(i), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "seq BIGINT, vessel_id BIGINT, feed STRING, recv_ts TIMESTAMP, line STRING")


def test_framing_reasons(spark):
    # Made-up sentences for this test, several deliberately corrupted.
    good = sentence("GPHDT,123.4,T")
    lines = [
        "",
        "$GPHD",
        "GPHDT,1,T*00",
        "$GPHDT,123.4,T",
        good[:-2] + ("00" if good[-2:] != "00" else "01"),
        "   " + good + "  ",
        good[:-2] + good[-2:].lower(),
        "$WIMWV,10.0,R,5.0,N,A",
        "$GPHDT,123.4,T*G1",
    ]
    out = {r["seq"]: r for r in S.frame_sentences(raw_lines(spark, lines)).collect()}
    assert [out[i + 1]["reject_reason"] for i in range(len(lines))] == [
        "empty", "short", "no_dollar", "no_checksum", "bad_checksum", None, None, None, "bad_checksum",
    ]
    assert out[6]["sentence_id"] == "GPHDT" and list(out[6]["fields"]) == ["123.4", "T"]
    assert list(out[8]["fields"]) == ["10.0", "R", "5.0", "N", "A"]
    assert out[2]["fields"] is None and out[2]["sentence_id"] is None
    quarantined = S.rejected(raw_lines(spark, lines))
    assert quarantined.columns == ["seq", "vessel_id", "feed", "recv_ts", "line", "reject_reason"]
    assert {r["seq"]: r["line"] for r in quarantined.collect()} == {
        i + 1: lines[i] for i in range(len(lines)) if out[i + 1]["reject_reason"] is not None
    }


def test_positions_temperature_and_clock(spark):
    # Made-up sentences for this test, some with malformed fields.
    lines = [
        sentence("GPGLL,4230.600,N,08715.300,W,120000,A"),
        sentence("GPGLL,4230.6e0,N,,W,120000,A"),
        sentence("YXMTW,50,F"),
        sentence("YXMTW,10,C"),
        sentence("GPZDA,235959.50,31,12,2024,00,00"),
        sentence("GPZDA,240000,31,12,2024,00,00"),
        sentence("GPZDA,120000,30,02,2024,00,00"),
    ]
    acc = S.accepted(raw_lines(spark, lines))
    pos = {r["seq"]: r for r in S.decode_positions(acc).collect()}
    assert pos[1]["lat"] == pytest.approx(42.51) and pos[1]["lng"] == pytest.approx(-87.255)
    assert pos[2]["lat"] is None and pos[2]["lng"] is None
    temp = {r["seq"]: r["temp_c"] for r in S.decode_water_temp(acc).collect()}
    assert temp[3] == pytest.approx(10.0) and temp[4] == pytest.approx(10.0)
    clock = {r["seq"]: r["gps_ts"] for r in S.decode_clock(acc).collect()}
    assert clock[5] == dt.datetime(2024, 12, 31, 23, 59, 59)
    assert clock[6] is None and clock[7] is None


def test_week_rollover_repair(spark):
    rows = [(1, 1, dt.datetime(2005, 6, 20, 8, 30, tzinfo=UTC)), (2, 1, dt.datetime(2009, 1, 1, tzinfo=UTC))]
    df = spark.createDataFrame(rows, "rec_id BIGINT, vessel_id BIGINT, ts TIMESTAMP")
    out = {r["rec_id"]: r for r in S.repair_week_rollover(df).collect()}
    assert out[1]["ts"] == dt.datetime(2025, 2, 3, 8, 30) and out[1]["repaired"]
    assert out[2]["ts"] == dt.datetime(2009, 1, 1) and not out[2]["repaired"]


def test_gate_rules_in_order():
    verdicts, _ = D.gate_walk([500, 520, 500, 700, 150, 920, 905, None], [None] * 8)
    assert verdicts == ["integer", "seed", "keep", "integer", "shallow", "jump", "keep", "shallow"]


def test_chunked_gate_equals_one_walk(spark):
    rng = random.Random(7)
    depths = []
    for i in range(400):
        r = rng.random()
        depths.append(None if r < 0.05 else 150 if r < 0.1 else rng.choice([500, 800]) if r < 0.2
                      else 3000 + rng.randint(-300, 300) + (4000 if r > 0.95 else 0))
    rows = [(i, 9, t(i * 3), None if d is None else d / 100.0) for i, d in enumerate(depths)]
    nav = spark.createDataFrame(rows, "rec_id BIGINT, vessel_id BIGINT, ts TIMESTAMP, depth_m DOUBLE") \
        .withColumn("depth_m", F.col("depth_m").cast("decimal(6,2)")) \
        .withColumn("lat", F.lit(None).cast("decimal(10,7)")).withColumn("lng", F.lit(None).cast("decimal(10,7)"))
    verdicts, _ = D.clean_depth(nav, chunk_s=60)
    got = [r["verdict"] for r in verdicts.orderBy("ts").collect()]
    want, _ = D.gate_walk(depths, [None] * 8)
    assert got == want


def _despike_by_rule(t_s, d):
    """The removal rule applied literally, one point list at a time."""
    pts = list(zip(t_s, d))
    while len(pts) > 4:
        tt = [p[0] for p in pts]
        dd = [p[1] for p in pts]
        s = [(dd[i + 1] - dd[i]) / (tt[i + 1] - tt[i]) for i in range(len(pts) - 1)]
        c = [(s[i + 1] - s[i]) / ((tt[i + 2] - tt[i]) / 2) for i in range(len(s) - 1)]
        mean_c = sum(c) / len(c)
        sd = (sum((x - mean_c) ** 2 for x in c) / (len(c) - 1)) ** 0.5
        flagged = [i for i, x in enumerate(c) if abs(x - mean_c) > max(2 * sd, 20)]
        if not flagged:
            break
        centre = sum(dd) / len(dd)
        drop = set()
        for i in flagged:
            trio = [abs(dd[j] - centre) for j in (i, i + 1, i + 2)]
            drop.add(i + trio.index(max(trio)))
        pts = [p for j, p in enumerate(pts) if j not in drop]
    return [p[0] for p in pts]


def _segment_frame(spark, series):
    rows = [(v, seg, t(s), float(d)) for v, seg, ts_, ds in series for s, d in zip(ts_, ds)]
    df = spark.createDataFrame(rows, "vessel_id BIGINT, segment_no BIGINT, ts TIMESTAMP, depth_m DOUBLE")
    return df.withColumn("depth_m", F.col("depth_m").cast("decimal(6,2)"))


def test_despike_single_spike(spark):
    d = [10.0] * 21
    d[10] = 50.0
    frame = _segment_frame(spark, [(1, 1, list(range(21)), d)])
    for bound in (1, 1000):
        out = D.despike(frame, chunk_s=bound).collect()
        assert sorted(r["ts"] for r in out) == [t(s).replace(tzinfo=None) for s in range(21) if s != 10]


def test_despike_matches_rule(spark):
    rng = np.random.default_rng(5)
    series = []
    for seg in range(1, 4):
        n = 150
        ts_ = np.cumsum(rng.integers(1, 4, n)).tolist()
        d = np.round(20 + np.cumsum(rng.normal(0, 0.2, n)), 2)
        d[rng.integers(0, n, 6)] += np.round(rng.uniform(25, 60, 6), 2)
        series.append((7, seg, ts_, d.tolist()))
    series.append((8, 1, [0, 1, 2, 3], [5.0, 50.0, 5.0, 5.0]))
    # Chunks of 60 s make the next-point lookups cross chunk edges.
    out = D.despike(_segment_frame(spark, series), chunk_s=60).collect()
    got = {(r["vessel_id"], r["segment_no"]): set() for r in out}
    for r in out:
        got[(r["vessel_id"], r["segment_no"])].add(r["ts"])
    for v, seg, ts_, d in series:
        want = _despike_by_rule([float(x) for x in ts_], d)
        assert sorted(got[(v, seg)]) == [t(s).replace(tzinfo=None) for s in want]


def test_thinning_leaves_no_interior_flat_points():
    d = np.array([10.0, 10.1, 10.2, 10.25, 10.3, 12.0, 12.1, 15.0])
    keep = D.thin_arrays(d, 0.4)
    kept = d[keep]
    small = np.abs(np.diff(kept)) < 0.4
    assert not any(small[i] and small[i + 1] for i in range(len(small) - 1))
    assert kept[0] == d[0] and kept[-1] == d[-1]


def _thin_by_rule(d, step):
    """One pass after another: delete the middle interior point of every flat run."""
    kept = list(range(len(d)))
    while True:
        runs, start = [], 0
        for i in range(1, len(kept) + 1):
            if i == len(kept) or abs(d[kept[i]] - d[kept[i - 1]]) >= step:
                runs.append((start, i - 1 - start))
                start = i
        drop = {a + m // 2 for a, m in runs if m >= 2}
        if not drop:
            return kept
        kept = [k for i, k in enumerate(kept) if i not in drop]


def test_thinning_matches_rule_for_every_chunk_size(spark):
    rng = np.random.default_rng(9)
    d = np.round(20 + np.cumsum(rng.normal(0, 0.15, 400)) + rng.choice([0, 3], 400, p=[0.97, 0.03]), 2)
    want = _thin_by_rule(d.tolist(), 0.4)
    assert D.thin_arrays(d, 0.4).tolist() == want
    frame = _segment_frame(spark, [(1, 1, list(range(400)), d.tolist())])
    for chunk_s in (50, 86400):
        got = sorted(r["ts"] for r in D.thin_flat_runs(frame, 0.4, chunk_s).collect())
        assert got == [t(s).replace(tzinfo=None) for s in want]


def test_clock_with_overlong_field_is_null(spark):
    # A made-up ZDA sentence whose day field is fused with the month and year.
    rows = [(1, 1, "nav", "ZDA", ["120000.00", "3112202400", "12", "2024"]), (2, 1, "nav", "ZDA", ["120000.00", "31", "12", "2024"])]
    fields = spark.createDataFrame(rows, "seq BIGINT, vessel_id BIGINT, feed STRING, kind STRING, f ARRAY<STRING>")
    body = F.concat(F.lit("GPZDA,"), F.array_join("f", ","))
    lines = fields.select("seq", "vessel_id", "feed", F.lit(None).cast("timestamp").alias("recv_ts"), body.alias("body"))
    lines = lines.withColumn("line", F.concat(F.lit("$"), "body", F.lit("*"), F.lpad(F.hex(xor_of_chars("body").cast("long")), 2, "0")))
    clocks = {r["seq"]: r["gps_ts"] for r in S.decode_clock(S.accepted(lines.drop("body"))).collect()}
    assert clocks[1] is None and clocks[2] is not None


def test_stored_seconds_without_speed_are_filled(spark, tmp_path):
    target = str(tmp_path / "true_wind")
    day = F.to_date("ts")
    old = spark.createDataFrame([(1, t(0), None, None), (1, t(1), 5.0, 6.0)], "vessel_id BIGINT, ts TIMESTAMP, dir_deg DOUBLE, speed_kn DOUBLE")
    old.withColumn("day", day).write.partitionBy("day").parquet(target)
    new = spark.createDataFrame([(1, t(0), 90.0, 7.0)], old.schema)
    store.replace_rows(new, target, ["vessel_id", "ts"])
    got = {r["ts"]: r["speed_kn"] for r in spark.read.parquet(target).collect()}
    assert sorted(got.values()) == [6.0, 7.0]


def test_segments_and_lag(spark):
    rows = [(1, 1, t(0), 5.0, 1.0), (2, 1, t(1), 5.0, 2.0), (3, 1, t(2), 5.0, 3.0), (4, 1, t(4), 5.0, 4.0),
            (5, 1, t(11), 5.0, 5.0)]
    nav = spark.createDataFrame(rows, "rec_id BIGINT, vessel_id BIGINT, ts TIMESTAMP, depth_m DOUBLE, temp_c DOUBLE")
    seg = {r["ts"]: r["segment_no"] for r in D.segment_track(nav).collect()}
    assert [seg[t(s).replace(tzinfo=None)] for s in (0, 1, 2, 4, 11)] == [1, 1, 1, 1, 2]
    pos = nav.withColumn("lat", F.lit(1.0)).withColumn("lng", F.lit(2.0))
    out = {r["ts"]: r["value"] for r in M.lag_correct(pos, nav, 2, "temp_c").collect()}
    assert out == {t(0).replace(tzinfo=None): 3.0, t(2).replace(tzinfo=None): 4.0}


def test_even_sample_ranks(spark):
    rows = [(1, t(i)) for i in range(10)]
    df = spark.createDataFrame(rows, "vessel_id BIGINT, ts TIMESTAMP")
    ranks = sorted(r["rank"] for r in M.even_sample(df, ["vessel_id"], 4).collect())
    assert ranks == [1, 4, 7, 10]


def test_compass_deviation_across_north(spark):
    rows = [(1, 359.0, 1.0), (1, 355.0, 5.0), (1, None, 3.0)]
    df = spark.createDataFrame(rows, "vessel_id BIGINT, gyro DOUBLE, flux DOUBLE")
    out = SU.compass_deviation(df).collect()
    assert len(out) == 1 and out[0]["sector_deg"] == 350 and out[0]["mean_dev_deg"] == pytest.approx(-6.0)


def test_wind_gust_vector_direction(spark):
    # Made-up anemometer sentences for this test; two are not valid samples.
    lines = ["$WIMWV,350.0,R,10.0,N,A", "$WIMWV,10.0,R,10.0,N,A", "$WIMWV,10.0,R,10.0,K,A", "$WIMWV,10.0,R,10.0,N,V"]
    rows = [(i + 1, 1, "wind", t(0.1 * i), line) for i, line in enumerate(lines)]
    raw = spark.createDataFrame(rows, "seq BIGINT, vessel_id BIGINT, feed STRING, recv_ts TIMESTAMP, line STRING")
    out = sensors.wind_gust_summary(sensors.wind_samples(S.accepted(raw))).collect()
    assert len(out) == 1
    r = out[0]
    assert r["n"] == 2 and r["mean_speed_kn"] == pytest.approx(10.0) and r["max_speed_kn"] == pytest.approx(10.0)
    assert min(r["dir_deg"], 360 - r["dir_deg"]) == pytest.approx(0.0, abs=1e-9)


def test_degrees_minutes_seconds_round_trip(spark):
    rows = [(1, 43.0928311, -87.9092993), (2, 0.0, 0.0), (3, -12.5, 179.9999999)]
    df = spark.createDataFrame(rows, "poi_id BIGINT, lat DOUBLE, lng DOUBLE") \
        .withColumn("lat", F.col("lat").cast("decimal(10,7)")).withColumn("lng", F.col("lng").cast("decimal(10,7)"))
    out = {r["poi_id"]: r for r in SU.convert_coordinates(df).collect()}
    assert out[1]["lat_dms"] == "43 05 34.19 N" and out[1]["lng_dms"] == "87 54 33.48 W"
    assert out[2]["lat_dms"].endswith("N") and out[2]["lng_dms"].endswith("E")
    assert out[3]["lat_back"] == pytest.approx(-12.5) and out[3]["lng_back"] == pytest.approx(180.0)
    for r in out.values():
        assert abs(r["lat_back"] - float(df.where(F.col("poi_id") == r["poi_id"]).first()["lat"])) < 0.01 / 3600 + 1e-12


def _hull_area(pts: np.ndarray) -> float:
    pts = sorted(map(tuple, pts))

    def half(seq):
        out = []
        for q in seq:
            while len(out) >= 2 and (out[-1][0] - out[-2][0]) * (q[1] - out[-2][1]) - (out[-1][1] - out[-2][1]) * (q[0] - out[-2][0]) <= 0:
                out.pop()
            out.append(q)
        return out

    hull = half(pts)[:-1] + half(pts[::-1])[:-1]
    return abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(hull, hull[1:] + hull[:1]))) / 2


def test_despike_on_stored_track_matches_rule(spark, small_dir):
    from keelson.plans import track

    segs = track.segments(spark, small_dir).toPandas()
    got = track.despike(spark, small_dir).toPandas()
    kept = set(zip(got.vessel_id, got.ts))
    want = set()
    for (v, _), g in segs.sort_values("ts").groupby(["vessel_id", "segment_no"]):
        secs = [x.value / 1e9 for x in g.ts]
        keep = set(_despike_by_rule(secs, [float(x) for x in g.depth_m]))
        want |= {(v, ts) for ts, s in zip(g.ts, secs) if s in keep}
    assert kept == want


def _stride_by_rule(rows):
    n = len(rows)
    if n < 90000:
        return 1, n
    skip, last = n // 80000, None
    while skip <= n:
        kept = sum(1 for src, i in rows if src == "chart" or i % skip == 0)
        last = (skip, kept)
        if kept < 90000:
            return last
        skip *= 2
    return last


@pytest.mark.parametrize("n, chart_every", [(200_000, 20), (100_000, 1), (95_000, 3)])
def test_decimation_strides_above_one(spark, n, chart_every):
    # Built soundings: every ``chart_every``-th id is a chart row.
    df = spark.range(n).select(
        F.lit(1).cast("long").alias("map_id"),
        F.when(F.col("id") % chart_every == 0, "chart").otherwise("vessel").alias("source"),
        (F.col("id") + 7).alias("sounding_id"),
    )
    rows = [("chart" if i % chart_every == 0 else "vessel", i + 7) for i in range(n)]
    skip, kept = _stride_by_rule(rows)
    out = M.decimate_to_budget(df).collect()[0]
    assert (out["n_in"], out["skip"], out["n_kept"], out["met"]) == (n, skip, kept, kept < 90000)


def test_republished_version_leaves_the_old_edition(spark, tmp_path):
    root = str(tmp_path / "grid")
    store.publish_snapshot(spark.range(3), root, "2024-06-01")
    before = spark.read.parquet(root + "/versions")
    store.publish_snapshot(spark.range(5), root, "2024-06-02")
    store.publish_snapshot(spark.range(2), root, "2024-06-01")
    assert before.count() == 3
    assert store.read_current(spark, root).count() == 2
    assert store.read_versions(spark, root).count() == 7


def test_cruise_distance_is_the_length_of_its_track(spark):
    from keelson.operators.cruises import cruise_report

    # One degree north, a second without a position, one degree back, then a new cruise.
    rows = [(0, 43.0), (1, 44.0), (2, None), (3, 43.0), (9000, 10.0)]
    nav = spark.createDataFrame([(1, s, lat, -87.0) for s, lat in rows], "vessel_id LONG, s LONG, lat DOUBLE, lng DOUBLE")
    nav = nav.select("vessel_id", F.timestamp_seconds("s").alias("ts"), "lat", "lng")
    none = nav.limit(0).select(
        "vessel_id", "ts", *(F.lit(None).cast("double").alias(c) for c in ("heading_deg", "angle_deg", "speed_kn", "depth_m"))
    )
    got = [(r.n, round(r.distance_km, 2), r.n_wind) for r in cruise_report(nav, none, none, none, none).orderBy("cruise_start").collect()]
    assert got == [(4, 222.39, 0), (1, 0.0, 0)]


def test_outliers_go_group_by_group(spark):
    rows = [(g, float(v)) for g in (1, 2) for v in range(200)] + [(1, 1e6), (1, 5000.0), (2, 210.0), (3, 7.0), (3, None)]
    kept = D.trim_outliers(spark.createDataFrame(rows, "g INT, v DOUBLE"), ["g"], "v").collect()
    # The second outlier of group 1 shows only once the first has gone.
    assert sorted(kept) == sorted([(g, float(v)) for g in (1, 2) for v in range(200)] + [(2, 210.0), (3, 7.0)])


def test_appends_are_whole_once_and_few_files_a_day(spark, tmp_path):
    target = str(tmp_path / "track")
    rows = spark.range(0, 4000, numPartitions=8).select(
        (F.col("id") % 2).alias("vessel_id"), F.timestamp_seconds(F.col("id") % 1000 * 200).alias("ts"), F.col("id").alias("seq"))
    assert store.append_new(rows.limit(0), target, ["vessel_id", "ts"], "seq") == 0
    assert store.append_new(rows.where("seq < 500"), target, ["vessel_id", "ts"], "seq") == 500
    assert store.append_new(rows, target, ["vessel_id", "ts"], "seq") == 500
    assert store.append_new(rows, target, ["vessel_id", "ts"], "seq") == 0
    assert sorted(r.seq for r in store.read_keyed(spark, target).collect()) == list(range(1000))
    assert all(len(list(day.glob("*.parquet"))) <= 2 for day in (tmp_path / "track").glob("day=*"))


def test_depth_surface_of_a_plane_with_one_wild_cell(spark, tmp_path):
    cells = [(1, x / 100, y / 100, 5 + x + 2.0 * y) for x in range(15) for y in range(12)] + [(1, 0.055, 0.055, 1e7)]
    cells += [(2, x / 100, 0.0, 1.0) for x in range(5)]  # a line spans no surface
    grid = spark.createDataFrame(cells, "map_id LONG, lng DOUBLE, lat DOUBLE, mean_depth_m DOUBLE")
    requests = spark.createDataFrame([(1, "", None, None), (2, "", None, None)], "map_id LONG, param STRING, zmin DOUBLE, zmax DOUBLE")
    nodes = jobs.publish_depth_contours(grid, requests, str(tmp_path)).collect()
    assert {(r.map_id, r.ix, r.iy) for r in nodes} == {(1, x, y) for x in range(300) for y in range(300)}
    assert all(abs(r.depth_m - (5 + 100 * r.lng + 200 * r.lat)) < 1e-6 for r in nodes if r.depth_m is not None)
    assert sum(r.depth_m is None for r in nodes) < 1200  # at most the rim, where rounding decides
    assert spark.read.parquet(str(tmp_path / "contours")).count() and spark.read.parquet(str(tmp_path / "classes")).count()
