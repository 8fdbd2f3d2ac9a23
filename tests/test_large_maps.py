"""Map layers move and store little for each point, raster node and frame, and stay right across block borders."""

from __future__ import annotations

import numpy as np
import pytest
from keelson.operators import maps as M
from keelson.plans import mapping

NODES = "map_id LONG, ix INT, iy INT, lng DOUBLE, lat DOUBLE, z DOUBLE"


def _exchanges(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_frames_of_a_survey_meet_their_counts_once(spark, small_dir):
    plan = mapping.survey_progress(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.split("Union")[0].count("Join") == 1


def test_parameter_points_are_worked_out_once(spark, small_dir):
    points = mapping.parameter_map(spark, small_dir)
    assert not [f for f in points.inputFiles() if "nav_track" in f]
    req, box, nav = (f(spark, small_dir) for f in (mapping.requests, mapping.boxes, mapping.nav))
    whole = {}
    for r in points.collect():
        whole.setdefault(r.map_id, []).append((r.ts, r.value))
    few = {}
    for r in mapping.parameter_points(req, box, nav, max_points=7).collect():
        few.setdefault(r.map_id, []).append((r.ts, r.value))
    assert max(map(len, whole.values())) > 7
    for m, rows in whole.items():
        rows.sort()
        want = rows if len(rows) <= 7 else [rows[j * (len(rows) - 1) // 6] for j in range(7)]
        assert sorted(few[m]) == want


def test_each_expression_is_worked_out_once_a_row(spark):
    rows = spark.createDataFrame([(1, 2.0, {3: "4.5"}), (2, None, None)], "rec_id LONG, depth_m DOUBLE, sonde MAP<INT, STRING>")
    requests = spark.createDataFrame(
        [(1, "depth_m "), (2, " depth_m"), (3, "cast(sonde[3] as double)"), (4, "no_such_name"), (5, "1 +")], "map_id LONG, param STRING")
    values, places = M.evaluate_parameters(rows, requests)
    first, second = (r["_values"] for r in values.orderBy("rec_id").collect())
    assert len(first) == 4 and second == [None] * 4
    assert {r["map_id"]: first[r["_nth"]] for r in places.collect()} == {1: 2.0, 2: 2.0, 3: 4.5, 4: None, 5: None}
