"""Reference SQL (DuckDB dialect) for the soundings, grid and map-box jobs.

Each constant states, over the stored tables registered as views under their
own names, what the Spark job of the same name returns.  The tests run both
and compare; the Spark jobs never use these strings.  Parameter maps evaluate
a request's own expression per row, which a fixed SQL text cannot state, so
they and the jobs built on them have no constant here.
"""

from __future__ import annotations

from keelson.plans.track_sql import GATE, SECONDS

# Kept vessel soundings and every chart sounding, tagged by source.
MERGED = f"""
{GATE},
merged AS (
    SELECT 'vessel' AS source, rec_id AS sounding_id, vessel_id, ts, lat, lng, depth_m FROM kept
    UNION ALL
    SELECT 'chart', id, CAST(NULL AS BIGINT), CAST(NULL AS TIMESTAMPTZ), lat, lng, depth_m
    FROM chart_soundings
)"""


def _grid(rows: str, where: str = "TRUE") -> str:
    """Cells of 1/10000 degree over ``rows`` (rounded half away from zero)."""
    return f"""
    SELECT CAST(round(lat * 10000) AS BIGINT) AS iy, CAST(round(lng * 10000) AS BIGINT) AS ix,
           count(*) AS n, sum(depth_m) AS sum_depth_m, max(ts) AS max_ts
    FROM {rows}
    WHERE lat IS NOT NULL AND lng IS NOT NULL AND depth_m IS NOT NULL AND {where}
    GROUP BY ALL"""


MERGE_SOUNDINGS = f"""
WITH RECURSIVE {MERGED}
SELECT * FROM merged
"""

SELECT_SOURCE = f"""
WITH RECURSIVE {MERGED},
choices AS (
    SELECT 'chart' AS which, * FROM merged WHERE ts IS NULL
    UNION ALL
    SELECT 'vessel', * FROM merged
    WHERE ts <= TIMESTAMPTZ '2024-06-30 23:59:59+00' OR depth_m <= 0.5
    UNION ALL
    SELECT 'both', * FROM merged
    WHERE ts IS NULL OR ts <= TIMESTAMPTZ '2024-06-30 23:59:59+00'
)
SELECT which, source, sounding_id, depth_m FROM choices
"""

GRID_AVERAGE = f"""
WITH RECURSIVE {MERGED}, cells AS ({_grid('merged')})
SELECT iy, ix, CAST(iy / 10000 AS DECIMAL(10, 4)) AS lat, CAST(ix / 10000 AS DECIMAL(10, 4)) AS lng,
       n, CAST(sum_depth_m AS DOUBLE) / n AS mean_depth_m, max_ts
FROM cells
"""

FLAG_RECENT_CELLS = f"""
WITH RECURSIVE {MERGED}, cells AS ({_grid('merged')}),
flagged AS (
    SELECT iy, ix, CAST(sum_depth_m AS DOUBLE) / n AS mean_depth_m,
           coalesce(max_ts > TIMESTAMPTZ '2024-06-30 00:00:00+00' - INTERVAL 24 HOUR, false) AS recent
    FROM cells
)
SELECT iy, ix, greatest(mean_depth_m, 0.0) AS depth_m, recent,
       CASE WHEN recent THEN '#FF6666' ELSE '#FFFFFF50' END AS color
FROM flagged
"""

TRACK_COVERAGE = f"""
WITH RECURSIVE {GATE}
SELECT DISTINCT vessel_id, CAST(round(lat, 5) AS DECIMAL(8, 5)) AS lat,
       CAST(round(lng, 5) AS DECIMAL(8, 5)) AS lng
FROM kept
WHERE lat IS NOT NULL AND lng IS NOT NULL AND depth_m > 0
"""

STABLE_CELLS = f"""
WITH {SECONDS},
cells AS (
    SELECT CAST(round(lat, 4) AS DECIMAL(7, 4)) AS lat, CAST(round(lng, 4) AS DECIMAL(8, 4)) AS lng,
           count(*) AS n, avg(CAST(depth_m AS DOUBLE)) AS mean_depth_m,
           stddev_pop(CAST(depth_m AS DOUBLE)) AS sd_depth_m, max(ts) AS max_ts
    FROM seconds
    WHERE lat IS NOT NULL AND lng IS NOT NULL AND depth_m IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM cells WHERE sd_depth_m < abs(mean_depth_m / 2)
"""

# Each request's ship row: newest position at or before end_ts, else the
# vessel's newest position overall (fallback).
POSITIONS = """
candidates AS (
    SELECT rec_id, vessel_id, ts, lat, lng, depth_m FROM nav_track
    WHERE lat IS NOT NULL AND lng IS NOT NULL
),
as_of AS (
    SELECT r.map_id, c.*
    FROM map_requests r JOIN candidates c ON c.vessel_id = r.vessel_id AND c.ts <= r.end_ts
    QUALIFY row_number() OVER (PARTITION BY r.map_id ORDER BY c.ts DESC, c.rec_id) = 1
),
newest AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY vessel_id ORDER BY ts DESC, rec_id) = 1
),
positions AS (
    SELECT r.map_id,
           coalesce(a.rec_id, n.rec_id) AS rec_id, coalesce(a.ts, n.ts) AS ts,
           coalesce(a.lat, n.lat) AS lat, coalesce(a.lng, n.lng) AS lng,
           CASE WHEN a.map_id IS NOT NULL THEN a.depth_m ELSE n.depth_m END AS depth_m,
           a.map_id IS NULL AS fallback
    FROM map_requests r
    JOIN newest n ON n.vessel_id = r.vessel_id
    LEFT JOIN as_of a ON a.map_id = r.map_id
),
boxes AS (
    SELECT r.map_id, r.vessel_id, r.param, r.start_ts, r.end_ts, r.lag_s,
           CASE WHEN r.mode = 'Rel' THEN CAST(p.lat AS DOUBLE) + coalesce(r.south, -0.005) ELSE r.south END AS south,
           CASE WHEN r.mode = 'Rel' THEN CAST(p.lat AS DOUBLE) + coalesce(r.north, 0.005) ELSE r.north END AS north,
           CASE WHEN r.mode = 'Rel' THEN CAST(p.lng AS DOUBLE) + coalesce(r.west, -0.01) ELSE r.west END AS west,
           CASE WHEN r.mode = 'Rel' THEN CAST(p.lng AS DOUBLE) + coalesce(r.east, 0.01) ELSE r.east END AS east
    FROM map_requests r LEFT JOIN positions p USING (map_id)
),
resolved AS (
    SELECT * FROM boxes
    WHERE south IS NOT NULL AND north IS NOT NULL AND west IS NOT NULL AND east IS NOT NULL
)"""

POSITION_AS_OF = f"""
WITH {POSITIONS}
SELECT map_id, rec_id, ts, lat, lng, depth_m, fallback FROM positions
"""

_IN_BOX = """CAST(m.lat AS DOUBLE) BETWEEN b.south AND b.north
         AND CAST(m.lng AS DOUBLE) BETWEEN b.west AND b.east"""

POINTS_IN_VIEW = f"""
WITH RECURSIVE {MERGED}, {POSITIONS}
SELECT b.map_id, b.south, b.north, b.west, b.east,
       count(m.source) AS n, count(CASE WHEN m.source = 'chart' THEN 1 END) AS n_chart
FROM resolved b LEFT JOIN merged m ON {_IN_BOX}
GROUP BY ALL
"""

FILTER_REGION_PERIOD = """
SELECT r.map_id, n.rec_id
FROM map_requests r
JOIN nav_track n
  ON CAST(n.lat AS DOUBLE) BETWEEN r.south AND r.north
 AND CAST(n.lng AS DOUBLE) BETWEEN r.west AND r.east
 AND (r.start_ts IS NULL OR n.ts >= r.start_ts)
 AND (r.end_ts IS NULL OR n.ts <= r.end_ts)
WHERE r.mode <> 'Rel'
  AND r.south IS NOT NULL AND r.north IS NOT NULL AND r.west IS NOT NULL AND r.east IS NOT NULL
"""

DECIMATE_TO_BUDGET = f"""
WITH RECURSIVE {MERGED}, {POSITIONS},
inside AS (
    SELECT b.map_id, m.source, m.sounding_id
    FROM resolved b JOIN merged m ON {_IN_BOX}
),
sizes AS (
    SELECT b.map_id, count(i.map_id) AS n_in
    FROM resolved b LEFT JOIN inside i USING (map_id) GROUP BY ALL
),
strides AS (
    SELECT map_id, n_in, 1 AS skip, 0 AS j FROM sizes WHERE n_in < 90000
    UNION ALL
    SELECT map_id, n_in, (n_in // 80000) * CAST(pow(2, j.range) AS BIGINT), j.range
    FROM sizes CROSS JOIN range(40) j
    WHERE n_in >= 90000 AND (n_in // 80000) * pow(2, j.range) <= n_in
),
tried AS (
    SELECT s.map_id, s.n_in, s.skip, s.j,
           count(CASE WHEN i.source = 'chart' OR i.sounding_id % s.skip = 0 THEN 1 END) AS n_kept
    FROM strides s LEFT JOIN inside i USING (map_id)
    GROUP BY ALL
),
chosen AS (
    SELECT * FROM tried
    QUALIFY row_number() OVER (PARTITION BY map_id
        ORDER BY CASE WHEN n_kept < 90000 THEN 0 ELSE 1 END, CASE WHEN n_kept < 90000 THEN j ELSE -j END) = 1
)
SELECT map_id, n_in, CAST(skip AS BIGINT) AS skip, n_kept, n_kept < 90000 AS met FROM chosen
"""

DEPTH_MAP = f"""
WITH RECURSIVE {MERGED}, {POSITIONS},
latest_sounding AS (SELECT max(ts) AS t FROM merged),
maps AS (
    SELECT b.*, coalesce(b.end_ts, (SELECT t FROM latest_sounding)) AS as_of
    FROM resolved b WHERE b.param = ''
),
cells AS (
    SELECT b.map_id, b.as_of,
           CAST(round(m.lat * 10000) AS BIGINT) AS iy, CAST(round(m.lng * 10000) AS BIGINT) AS ix,
           count(*) AS n, sum(m.depth_m) AS sum_depth_m, max(m.ts) AS max_ts
    FROM maps b JOIN merged m ON {_IN_BOX} AND (m.ts IS NULL OR m.ts <= b.as_of)
    WHERE m.depth_m IS NOT NULL
    GROUP BY ALL
)
SELECT map_id, CAST(iy / 10000 AS DECIMAL(10, 4)) AS lat, CAST(ix / 10000 AS DECIMAL(10, 4)) AS lng,
       n, greatest(CAST(sum_depth_m AS DOUBLE) / n, 0.0) AS mean_depth_m, max_ts,
       coalesce(max_ts > as_of - INTERVAL 24 HOUR, false) AS recent
FROM cells
"""

MAP_SURVEY_TRACKS = f"""
WITH RECURSIVE {MERGED}, {POSITIONS},
maps AS (SELECT b.*, coalesce(b.end_ts, (SELECT max(ts) FROM merged)) AS as_of FROM resolved b WHERE b.param = '')
SELECT DISTINCT b.map_id, CAST(round(m.lat, 5) AS DECIMAL(8, 5)) AS lat, CAST(round(m.lng, 5) AS DECIMAL(8, 5)) AS lng
FROM maps b JOIN merged m ON {_IN_BOX} AND m.ts <= b.as_of
"""

EXPORT_DELIMITED = f"""
SELECT map_id, lat, lng, mean_depth_m AS depth,
       CASE WHEN recent THEN '#FF6666' ELSE '#FFFFFF50' END AS color
FROM ({DEPTH_MAP})
"""

SCALE_SOUNDINGS = f"""
WITH RECURSIVE {MERGED}
SELECT source, sounding_id,
       CAST(round(lat * 1000000) AS BIGINT) AS lat_s,
       CAST(round(lng * 1000000) AS BIGINT) AS lng_s,
       CAST(depth_m * 10000 AS BIGINT) AS depth_s,
       CAST(CAST(round(lat * 1000000) AS BIGINT) / 1000000 AS DECIMAL(10, 6)) AS lat_back,
       CAST(CAST(round(lng * 1000000) AS BIGINT) / 1000000 AS DECIMAL(10, 6)) AS lng_back,
       CAST(CAST(depth_m * 10000 AS BIGINT) / 10000 AS DECIMAL(6, 2)) AS depth_back
FROM merged
"""

PUBLISH_SNAPSHOT = f"""
WITH RECURSIVE {MERGED},
versions(version) AS (VALUES (DATE '2024-01-01'), (DATE '2024-07-01')),
cells AS (
    SELECT v.version,
           CAST(round(m.lat * 10000) AS BIGINT) AS iy, CAST(round(m.lng * 10000) AS BIGINT) AS ix,
           count(*) AS n, sum(m.depth_m) AS sum_depth_m, max(m.ts) AS max_ts
    FROM versions v JOIN merged m
      ON m.ts IS NULL OR m.ts < timezone('UTC', CAST(v.version AS TIMESTAMP))
    WHERE m.lat IS NOT NULL AND m.lng IS NOT NULL AND m.depth_m IS NOT NULL
    GROUP BY ALL
)
SELECT version, iy, ix, n, CAST(sum_depth_m AS DOUBLE) / n AS mean_depth_m, max_ts FROM cells
"""

MAINTAIN_GRID = f"""
WITH RECURSIVE {MERGED}, cells AS ({_grid('merged')})
SELECT iy, ix, CAST(sum_depth_m AS DECIMAL(20, 2)) AS sum_depth_m, n, max_ts,
       CAST(sum_depth_m AS DOUBLE) / n AS mean_depth_m
FROM cells
"""

STREAM_DEPTH_GRID = f"""
WITH RECURSIVE {GATE}, cells AS ({_grid('kept')})
SELECT iy, ix, n, CAST(sum_depth_m AS DECIMAL(20, 2)) AS sum_depth_m,
       CAST(sum_depth_m AS DOUBLE) / n AS mean_depth_m, max_ts
FROM cells
"""

STREAM_DEDUP = f"""
WITH {SECONDS}
SELECT rec_id, vessel_id, ts, depth_m, lat, lng FROM seconds
"""

SURVEY_PROGRESS = f"""
WITH RECURSIVE {MERGED},
candidates AS (
    SELECT rec_id, vessel_id, ts, lat, lng FROM nav_track
    WHERE lat IS NOT NULL AND lng IS NOT NULL
),
frames AS (
    SELECT r.map_id, r.vessel_id, r.mode, r.south, r.north, r.west, r.east,
           unnest(generate_series(r.start_ts, r.end_ts, INTERVAL 30 SECOND)) AS frame_ts
    FROM map_requests r
    WHERE r.param = '' AND r.start_ts IS NOT NULL AND r.end_ts IS NOT NULL
),
ships AS (
    SELECT f.*, c.lat, c.lng
    FROM frames f
    LEFT JOIN LATERAL (
        SELECT lat, lng FROM candidates c
        WHERE c.vessel_id = f.vessel_id AND c.ts <= f.frame_ts
        ORDER BY c.ts DESC, c.rec_id LIMIT 1
    ) c ON TRUE
),
boxes AS (
    SELECT map_id, frame_ts, lat, lng,
           CASE WHEN mode = 'Rel' THEN CAST(lat AS DOUBLE) + coalesce(south, -0.005) ELSE south END AS bs,
           CASE WHEN mode = 'Rel' THEN CAST(lat AS DOUBLE) + coalesce(north, 0.005) ELSE north END AS bn,
           CASE WHEN mode = 'Rel' THEN CAST(lng AS DOUBLE) + coalesce(west, -0.01) ELSE west END AS bw,
           CASE WHEN mode = 'Rel' THEN CAST(lng AS DOUBLE) + coalesce(east, 0.01) ELSE east END AS be
    FROM ships
)
SELECT b.map_id, b.frame_ts, b.lat, b.lng,
       CASE WHEN b.bs IS NULL OR b.bn IS NULL OR b.bw IS NULL OR b.be IS NULL THEN NULL
            ELSE (SELECT count(DISTINCT (CAST(round(m.lat * 10000) AS BIGINT), CAST(round(m.lng * 10000) AS BIGINT)))
                  FROM merged m
                  WHERE m.depth_m IS NOT NULL
                    AND CAST(m.lat AS DOUBLE) BETWEEN b.bs AND b.bn
                    AND CAST(m.lng AS DOUBLE) BETWEEN b.bw AND b.be
                    AND (m.ts IS NULL OR m.ts <= b.frame_ts)) END AS n_cells
FROM boxes b
"""
