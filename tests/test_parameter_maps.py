"""Parameter maps checked against a per-request brute force, and the layers built on them."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from comparison import differences, duckdb_over, normalise

from keelson.plans import mapping, mapping_sql


def _brute_force_points(data_dir: str) -> pd.DataFrame:
    """Each request's expression evaluated by DuckDB over its own vessel's rows."""
    con = duckdb_over(data_dir)
    boxes = con.sql(mapping_sql.POINTS_IN_VIEW).df()
    reqs = con.sql("SELECT * FROM map_requests WHERE param <> ''").df()
    frames = []
    for r in reqs.itertuples():
        box = boxes[boxes.map_id == r.map_id]
        if box.empty:
            continue
        b = box.iloc[0]
        start = "TRUE" if pd.isna(r.start_ts) else f"ts >= TIMESTAMPTZ '{r.start_ts.isoformat()}'"
        end = "TRUE" if pd.isna(r.end_ts) else f"ts <= TIMESTAMPTZ '{r.end_ts.isoformat()}'"
        sql = f"""
        WITH seconds AS (
            SELECT * FROM nav_track WHERE vessel_id = {r.vessel_id}
            QUALIFY row_number() OVER (PARTITION BY ts ORDER BY rec_id) = 1
        ),
        later AS (
            SELECT ts - INTERVAL ({r.lag_s}) SECOND AS p_ts, try(CAST(({r.param.strip()}) AS DOUBLE)) AS value
            FROM seconds
        )
        SELECT {r.map_id} AS map_id, s.ts, CAST(round(s.lat, 5) AS DOUBLE) AS lat,
               CAST(round(s.lng, 5) AS DOUBLE) AS lng, l.value
        FROM seconds s JOIN later l ON l.p_ts = s.ts
        WHERE {start.replace('ts', 's.ts')} AND {end.replace('ts', 's.ts')}
          AND s.lat IS NOT NULL AND s.lng IS NOT NULL
          AND CAST(s.lat AS DOUBLE) BETWEEN {float(b.south)!r} AND {float(b.north)!r}
          AND CAST(s.lng AS DOUBLE) BETWEEN {float(b.west)!r} AND {float(b.east)!r}
          AND l.value IS NOT NULL AND NOT isnan(l.value) AND l.value < 500
        """
        frames.append(con.sql(sql).df())
    return pd.concat(frames, ignore_index=True) if frames else pd.DataFrame(
        columns=["map_id", "ts", "lat", "lng", "value"])


@pytest.fixture(scope="module")
def points(spark, small_dir):
    return normalise(mapping.parameter_map(spark, small_dir).toPandas())


def test_parameter_map_matches_brute_force(spark, small_dir, points):
    want = _brute_force_points(small_dir)
    assert len(want) > 0
    assert not differences(points, want, ("map_id", "ts"))


def test_map_extent(spark, small_dir, points):
    got = normalise(mapping.map_extent(spark, small_dir).toPandas()).set_index("map_id")
    for map_id, p in points.groupby("map_id"):
        e = got.loc[map_id]
        assert e.n == len(p)
        assert (e.min_lat, e.max_lat, e.min_value, e.max_value) == pytest.approx(
            (p.lat.min(), p.lat.max(), p.value.min(), p.value.max()))
        dlat, dlng = p.lat.max() - p.lat.min(), p.lng.max() - p.lng.min()
        want = 1.0 if dlat == 0 or dlng == 0 else dlng / dlat * math.cos(math.radians((p.lat.min() + p.lat.max()) / 2))
        assert e.aspect == pytest.approx(want)


def _bins(p: pd.DataFrame, nx=300, ny=200) -> pd.DataFrame:
    def index(x, n):
        lo, hi = x.min(), x.max()
        if hi == lo:
            return np.zeros(len(x), dtype=int), lo, 0.0
        return np.minimum(np.floor((x - lo) / (hi - lo) * n).astype(int), n - 1), lo, (hi - lo) / n
    ix, lng0, wx = index(p.lng.to_numpy(float), nx)
    iy, lat0, wy = index(p.lat.to_numpy(float), ny)
    g = pd.DataFrame({"ix": ix, "iy": iy, "value": p.value.to_numpy(float)}).groupby(["ix", "iy"])
    out = g.value.agg(["count", "mean"]).reset_index()
    out["lng"] = lng0 + (out.ix + 0.5) * wx
    out["lat"] = lat0 + (out.iy + 0.5) * wy
    return out


def test_bin_points(spark, small_dir, points):
    got = normalise(mapping.bin_points(spark, small_dir).toPandas())
    for map_id, p in points.groupby("map_id"):
        want = _bins(p).set_index(["ix", "iy"])
        mine = got[got.map_id == map_id].set_index(["ix", "iy"])
        assert sorted(mine.index) == sorted(want.index)
        for key, row in mine.iterrows():
            w = want.loc[key]
            assert (row.n, row.mean_value, row.lng, row.lat) == pytest.approx((w["count"], w["mean"], w.lng, w.lat))


def test_classify_surface(spark, small_dir, points):
    got = normalise(mapping.classify_surface(spark, small_dir).toPandas())
    reqs = duckdb_over(small_dir).sql("SELECT map_id, param, zmin, zmax FROM map_requests").df().set_index("map_id")
    for map_id, p in points.groupby("map_id"):
        bins = _bins(p)
        r = reqs.loc[map_id]
        lo, hi = (r.zmin, r.zmax) if not (pd.isna(r.zmin) or pd.isna(r.zmax)) else (bins["mean"].min(), bins["mean"].max())
        k = 131 if r.param.strip().lower() == "depth_m" else 151
        mine = got[got.map_id == map_id].set_index(["ix", "iy"])["class"]
        for b in bins.itertuples():
            z = b.mean
            if z < lo or z > hi:
                want = None
            elif hi == lo:
                want = 1
            else:
                c = k if z == hi else math.floor((z - lo) / (hi - lo) * k) + 1
                want = k + 1 - c if k == 131 else c
            assert mine.loc[(b.ix, b.iy)] == want


def test_project_layers_cover_every_layer(spark, small_dir, points):
    got = normalise(mapping.project_layers(spark, small_dir).toPandas())
    n_poi = duckdb_over(small_dir).sql("SELECT count(*) FROM poi_marks").fetchall()[0][0]
    for map_id, p in points.groupby("map_id"):
        mine = got[got.map_id == map_id]
        assert (mine.layer == "track").sum() == len(p)
        assert (mine.layer == "poi").sum() == n_poi
        assert (mine.layer == "ship").sum() == 1
        track = mine[mine.layer == "track"]
        xs = track.x.dropna()
        assert ((xs >= -1e-9) & (xs <= 1200 + 1e-9)).all()


def test_attach_sonde_takes_latest_fresh_record(spark, small_dir):
    from keelson.plans import track

    got = track.attach_sonde(spark, small_dir).toPandas().set_index("rec_id")
    nav = duckdb_over(small_dir).sql(
        "SELECT rec_id, vessel_id, ts, layout_id, sonde IS NOT NULL AS has FROM nav_track"
    ).df()
    nav["ts"] = nav.ts.dt.tz_convert("UTC").dt.tz_localize(None)
    nav = nav.sort_values(["vessel_id", "ts", "rec_id"])
    for _, g in nav.groupby("vessel_id"):
        last = None
        for r in g.itertuples():
            if r.has:
                last = (r.ts, r.layout_id)
            row = got.loc[r.rec_id]
            fresh = last is not None and (r.ts - last[0]).total_seconds() <= 5
            if fresh:
                assert row.sonde_ts == last[0] and row.layout_id == last[1]
            else:
                assert pd.isna(row.sonde_ts) and row.sonde is None


def test_exports_keep_every_point_in_their_formats(spark, small_dir, points):
    from keelson.plans import jobs

    per_map = points.groupby("map_id").size()
    docs = jobs.export_points_json(spark, small_dir).toPandas()
    assert docs.groupby("map_id").size().to_dict() == {k: min(v, 20000) for k, v in per_map.items()}
    six = r"^-?[0-9]+\.[0-9]{6}$"
    for c in ("lat", "lng", "depth"):
        assert docs[c].str.match(six).all()
    assert docs.recdate.str.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$").all()
    kml = jobs.export_track_kml(spark, small_dir).toPandas().set_index("map_id")
    for map_id, n in per_map.items():
        lines = kml.loc[map_id, "coordinates"].split("\n")
        assert kml.loc[map_id, "n_points"] == n == len(lines)
        assert all(len(line.split(",")) == 3 and line.endswith(",0") for line in lines)


def test_every_map_with_data_is_contoured(spark, odd_dir):
    from keelson.plans import jobs, mapping

    layers = {(r.map_id, r.layer) for r in jobs.contour_map(spark, odd_dir).collect()}
    cells = mapping.depth_map(spark, odd_dir).groupBy("map_id").count().where("count > 100").collect()
    assert cells and all((r.map_id, "raster") in layers for r in cells)


def test_range_join_of_any_box_size(spark):
    from keelson.operators.maps import points_in_boxes

    boxes = [(1, -90.0, 90.0, -180.0, 180.0), (2, 41.5, 41.5, -87.5, -87.5), (3, 41.4999, 41.5001, -88.0, -87.0), (4, 42.0, 41.0, -88.0, -87.0),
             (5, 0.0, 41.5, -87.5, 0.0), (6, 41.49, 41.55, -87.51, -87.49)]
    points = [(k, 41.5 + (k % 7 - 3) * 0.01, -87.5 + (k // 7 - 3) * 0.01) for k in range(49)] + [(50, None, 1.0), (51, 89.0, -179.0)]
    frame = spark.createDataFrame(points, "p long, lat double, lng double")
    got = points_in_boxes(frame, spark.createDataFrame(boxes, "map_id long, south double, north double, west double, east double"))
    want = {(m, p) for m, s, n, w, e in boxes for p, lat, lng in points if lat is not None and s <= lat <= n and w <= lng <= e}
    rows = [(r.map_id, r.p) for r in got.collect()]
    assert len(rows) == len(want) and set(rows) == want
