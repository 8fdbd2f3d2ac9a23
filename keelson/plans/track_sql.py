"""Reference SQL (DuckDB dialect) for the stored-track jobs of ``track``.

Each constant states, over the stored tables registered as views under their
own names, what the Spark job of the same name returns.  The tests run both
and compare; the Spark jobs never use these strings.
"""

from __future__ import annotations

# One row per stored (vessel, second): the first arrival (lowest rec_id).
SECONDS = """
seconds AS (
    SELECT * FROM nav_track
    QUALIFY row_number() OVER (PARTITION BY vessel_id, ts ORDER BY rec_id) = 1
)"""

# The eight-slot moving-mean depth gate, walked per vessel in time order.
# Slots hold centimetres so every comparison is exact.
GATE = f"""
{SECONDS},
gate_in AS (
    SELECT vessel_id, ts, rec_id, depth_m, lat, lng,
           CAST(depth_m * 100 AS BIGINT) AS d,
           row_number() OVER (PARTITION BY vessel_id ORDER BY ts) AS i
    FROM seconds
),
gate_walk AS (
    SELECT vessel_id, CAST(0 AS BIGINT) AS i,
           [NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL]::BIGINT[] AS slots,
           CAST(NULL AS VARCHAR) AS verdict
    FROM (SELECT DISTINCT vessel_id FROM gate_in)
    UNION ALL
    SELECT g.vessel_id, g.i,
           list_slice(w.slots, 2, 8) || [CASE WHEN v.verdict IN ('seed', 'keep') THEN g.d END],
           v.verdict
    FROM gate_walk w
    JOIN gate_in g ON g.vessel_id = w.vessel_id AND g.i = w.i + 1
    CROSS JOIN LATERAL (
        SELECT CASE
            WHEN g.d IS NULL OR g.d <= 200 THEN 'shallow'
            WHEN g.d < 1000 AND g.d % 100 = 0
                 AND CASE WHEN len(list_filter(w.slots, lambda x: x IS NOT NULL)) = 0 THEN abs(g.d) > 50
                          ELSE abs(g.d * len(list_filter(w.slots, lambda x: x IS NOT NULL)) - list_sum(w.slots))
                               > 50 * len(list_filter(w.slots, lambda x: x IS NOT NULL)) END
                THEN 'integer'
            WHEN len(list_filter(w.slots, lambda x: x IS NOT NULL)) = 0 THEN 'seed'
            WHEN abs(g.d * len(list_filter(w.slots, lambda x: x IS NOT NULL)) - list_sum(w.slots))
                 < 400 * len(list_filter(w.slots, lambda x: x IS NOT NULL)) THEN 'keep'
            ELSE 'jump'
        END AS verdict
    ) v
),
verdicts AS (
    SELECT g.vessel_id, g.ts, g.rec_id, g.depth_m, g.lat, g.lng, w.verdict
    FROM gate_in g JOIN gate_walk w ON w.vessel_id = g.vessel_id AND w.i = g.i
),
kept AS (
    SELECT vessel_id, ts, rec_id, lat, lng, depth_m FROM verdicts WHERE verdict = 'keep'
)"""

CLEAN_DEPTH_VERDICTS = f"""
WITH RECURSIVE {GATE}
SELECT vessel_id, ts, rec_id, depth_m, verdict FROM verdicts
"""

CLEAN_SOUNDINGS_UPDATE = f"""
WITH RECURSIVE {GATE}
SELECT vessel_id, ts, lat, lng, depth_m FROM kept
"""

LATEST_STATE = """
SELECT vessel_id, ts, rec_id, lat, lng, depth_m, cog_true, sog_kn
FROM nav_track
WHERE lat IS NOT NULL AND lng IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vessel_id ORDER BY ts DESC, rec_id) = 1
"""

LOCALIZE_TIMES = """
SELECT rec_id,
       strftime(timezone('America/Chicago', ts), '%Y-%m-%d %H:%M:%S') AS local_time,
       CAST((epoch_us(timezone('America/Chicago', ts)) - epoch_us(timezone('UTC', ts)))
            // 60000000 AS INTEGER) AS utc_offset_min
FROM nav_track
"""

TIME_ROLLUP = f"""
WITH {SECONDS},
grains(grain) AS (VALUES ('minute'), ('hour'), ('day'))
SELECT vessel_id, grain,
       timezone('UTC', date_trunc(grain, timezone('UTC', ts))) AS bucket_start,
       count(*) AS n, count(depth_m) AS n_depth,
       avg(CAST(depth_m AS DOUBLE)) AS mean_depth_m,
       avg(CAST(temp_c AS DOUBLE)) AS mean_temp_c,
       avg(CAST(sog_kn AS DOUBLE)) AS mean_sog_kn
FROM seconds CROSS JOIN grains
GROUP BY ALL
"""

# Depth points split into segments where the gap exceeds five seconds.
SEGMENTS = f"""
{SECONDS},
points AS (
    SELECT vessel_id, ts, depth_m,
           CASE WHEN epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY vessel_id ORDER BY ts))
                     > 5000000 THEN 1 ELSE 0 END AS brk
    FROM seconds WHERE depth_m IS NOT NULL
),
segments AS (
    SELECT vessel_id, ts, depth_m,
           1 + sum(brk) OVER (PARTITION BY vessel_id ORDER BY ts) AS segment_no
    FROM points
)"""

SEGMENT_TRACK = f"""
WITH {SEGMENTS}
SELECT vessel_id, ts, CAST(segment_no AS BIGINT) AS segment_no FROM segments
"""

DEPTH_DERIVATIVES = f"""
WITH {SEGMENTS},
slopes AS (
    SELECT vessel_id, ts, segment_no,
           epoch_us(ts) / 1e6 AS t,
           (CAST(lead(depth_m) OVER w AS DOUBLE) - CAST(depth_m AS DOUBLE))
               / ((epoch_us(lead(ts) OVER w) - epoch_us(ts)) / 1e6) AS slope,
           epoch_us(lead(ts, 2) OVER w) / 1e6 AS t2
    FROM segments
    WINDOW w AS (PARTITION BY vessel_id, segment_no ORDER BY ts)
)
SELECT vessel_id, ts, CAST(segment_no AS BIGINT) AS segment_no, slope,
       (lead(slope) OVER w - slope) / ((t2 - t) / 2) AS curvature
FROM slopes
WINDOW w AS (PARTITION BY vessel_id, segment_no ORDER BY ts)
"""


def _sigma_passes(passes: int = 10, k: int = 10) -> str:
    steps = [
        f"""
p0 AS (
    SELECT vessel_id, ts, depth_m, CAST(timezone('UTC', ts) AS DATE) AS day
    FROM {'seconds'} WHERE depth_m IS NOT NULL
)"""
    ]
    for i in range(1, passes + 1):
        steps.append(
            f"""
p{i} AS (
    SELECT vessel_id, ts, depth_m, day FROM (
        SELECT *, avg(CAST(depth_m AS DOUBLE)) OVER g AS mu,
               stddev_samp(CAST(depth_m AS DOUBLE)) OVER g AS sd
        FROM p{i - 1}
        WINDOW g AS (PARTITION BY vessel_id, day)
    )
    WHERE sd IS NULL OR sd = 0 OR abs(CAST(depth_m AS DOUBLE) - mu) <= {k} * sd
)"""
        )
    return ",".join(steps)


SIGMA_TRIM = f"""
WITH {SECONDS}, {_sigma_passes()}
SELECT vessel_id, ts, depth_m FROM p10
"""

EVEN_SAMPLE = f"""
WITH {SECONDS},
ranked AS (
    SELECT vessel_id, ts,
           row_number() OVER (PARTITION BY vessel_id ORDER BY ts) AS rank,
           count(*) OVER (PARTITION BY vessel_id) AS n
    FROM seconds
),
wanted AS (
    SELECT DISTINCT c.vessel_id, 1 + (j.range * (c.n - 1)) // 19999 AS rank
    FROM (SELECT DISTINCT vessel_id, n FROM ranked WHERE n > 20000) c
    CROSS JOIN range(20000) j
)
SELECT r.vessel_id, r.ts, CAST(r.rank AS BIGINT) AS rank
FROM ranked r
WHERE r.n <= 20000
   OR EXISTS (SELECT 1 FROM wanted w WHERE w.vessel_id = r.vessel_id AND w.rank = r.rank)
"""

LAG_CORRECT = f"""
WITH {SECONDS}
SELECT a.vessel_id, a.ts, a.lat, a.lng, b.temp_c AS value
FROM seconds a
JOIN seconds b ON b.vessel_id = a.vessel_id AND b.ts = a.ts + INTERVAL 2 SECOND
WHERE a.lat IS NOT NULL AND a.lng IS NOT NULL
"""

READ_TABLE = """
SELECT rec_id, ts, CAST(lat AS DOUBLE) AS lat, CAST(lng AS DOUBLE) AS lng,
       CAST(depth_m AS DOUBLE) AS value
FROM nav_track
"""

COMPASS_DEVIATION = """
SELECT vessel_id, CAST(10 * floor(gyro / 10) AS INTEGER) AS sector_deg, count(*) AS n,
       avg(((CAST(gyro AS DOUBLE) - CAST(flux AS DOUBLE) + 180) % 360 + 360) % 360 - 180)
           AS mean_dev_deg
FROM compass_checks
WHERE gyro IS NOT NULL AND flux IS NOT NULL
GROUP BY ALL
"""


def _dms(x: str, pos: str, neg: str) -> str:
    return f"""(
    WITH s AS (SELECT round(abs({x}) * 3600, 2) AS sec)
    SELECT CAST(floor(sec / 3600) AS BIGINT) || ' '
        || lpad(CAST(CAST(floor((sec - floor(sec / 3600) * 3600) / 60) AS BIGINT) AS VARCHAR), 2, '0') || ' '
        || printf('%05.2f', CAST(sec - floor(sec / 3600) * 3600 - floor((sec - floor(sec / 3600) * 3600) / 60) * 60 AS DOUBLE))
        || ' ' || CASE WHEN {x} < 0 THEN '{neg}' ELSE '{pos}' END
    FROM s)"""


def _back(x: str) -> str:
    return f"""(
    WITH s AS (SELECT round(abs({x}) * 3600, 2) AS sec)
    SELECT (CASE WHEN {x} < 0 THEN -1 ELSE 1 END)
        * (floor(sec / 3600) + floor((sec - floor(sec / 3600) * 3600) / 60) / 60.0
           + CAST(sec - floor(sec / 3600) * 3600 - floor((sec - floor(sec / 3600) * 3600) / 60) * 60 AS DOUBLE) / 3600.0)
    FROM s)"""


CONVERT_COORDINATES = f"""
SELECT poi_id,
       {_dms('lat', 'N', 'S')} AS lat_dms,
       {_dms('lng', 'E', 'W')} AS lng_dms,
       CAST({_back('lat')} AS DOUBLE) AS lat_back,
       CAST({_back('lng')} AS DOUBLE) AS lng_back
FROM poi_marks
"""

# Layout slots as rows: (layout_id, slot, field_id).
LAYOUT_SLOTS = """
layout_slots AS (
    SELECT layout_id, CAST(right(slot_name, 2) AS INTEGER) AS slot, field_id
    FROM (UNPIVOT sonde_layouts ON COLUMNS('^slot_[0-9]+$') INTO NAME slot_name VALUE field_id)
)"""

SONDE_READINGS = rf"""
WITH {LAYOUT_SLOTS},
entries AS (
    SELECT rec_id, vessel_id, ts, layout_id, unnest(map_entries(sonde)) AS e
    FROM nav_track WHERE sonde IS NOT NULL
)
SELECT e.rec_id, e.vessel_id, e.ts, e.e.key AS slot, s.field_id,
       trim(f.description) AS description, e.e.value AS text,
       CASE WHEN regexp_matches(regexp_replace(e.e.value, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$')
            THEN CAST(regexp_replace(e.e.value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
FROM entries e
LEFT JOIN layout_slots s ON s.layout_id = e.layout_id AND s.slot = e.e.key
LEFT JOIN sonde_fields f ON f.field_id = s.field_id
"""

CHANNEL_LABELS = rf"""
WITH {LAYOUT_SLOTS},
firsts AS (
    SELECT r.map_id, n.layout_id
    FROM map_requests r JOIN nav_track n
      ON n.vessel_id = r.vessel_id AND (r.start_ts IS NULL OR n.ts >= r.start_ts)
    QUALIFY row_number() OVER (PARTITION BY r.map_id ORDER BY n.ts, n.rec_id) = 1
)
SELECT f.map_id, s.slot, f.layout_id, s.field_id,
       regexp_replace(d.description, '^\s+|\s+$', '', 'g') AS description
FROM firsts f
JOIN layout_slots s ON s.layout_id = f.layout_id
LEFT JOIN sonde_fields d ON d.field_id = s.field_id
WHERE f.layout_id IS NOT NULL AND s.field_id > 0
"""

# Per-second wind, heading and motion, one row per second each, joined.
ALIGNED = f"""
{SECONDS},
wind AS (
    SELECT vessel_id, ts, angle_deg, speed_kn AS wind_kn FROM wind_seconds
    QUALIFY row_number() OVER (PARTITION BY vessel_id, ts
        ORDER BY n DESC NULLS LAST, angle_deg DESC NULLS LAST, speed_kn DESC NULLS LAST) = 1
),
heading AS (
    SELECT vessel_id, ts, heading_deg FROM gyro_seconds
    QUALIFY row_number() OVER (PARTITION BY vessel_id, ts
        ORDER BY n DESC NULLS LAST, heading_deg DESC NULLS LAST) = 1
),
aligned AS (
    SELECT w.vessel_id, w.ts, w.angle_deg, w.wind_kn, h.heading_deg,
           s.cog_true, s.sog_kn, s.lat, s.lng
    FROM wind w
    JOIN heading h USING (vessel_id, ts)
    JOIN seconds s USING (vessel_id, ts)
),
true_wind AS (
    SELECT vessel_id, ts,
           wind_kn * cos(radians(angle_deg + heading_deg)) - sog_kn * cos(radians(cog_true)) AS nn,
           wind_kn * sin(radians(angle_deg + heading_deg)) - sog_kn * sin(radians(cog_true)) AS ee
    FROM aligned
    WHERE angle_deg IS NOT NULL AND wind_kn IS NOT NULL AND heading_deg IS NOT NULL
      AND cog_true IS NOT NULL AND sog_kn IS NOT NULL
)"""

ALIGN_SENSORS = f"""
WITH {ALIGNED}
SELECT vessel_id, ts, angle_deg, wind_kn, heading_deg, cog_true, sog_kn, lat, lng FROM aligned
"""

NEWEST_PENDING = f"""
WITH {ALIGNED}
SELECT vessel_id, ts, rank FROM (
    SELECT vessel_id, ts,
           CAST(row_number() OVER (PARTITION BY vessel_id ORDER BY ts DESC) AS INTEGER) AS rank
    FROM aligned
) WHERE rank <= 10000
"""

TRUE_WIND_UPDATE = f"""
WITH {ALIGNED}
SELECT vessel_id, ts,
       CASE WHEN nn = 0 AND ee = 0 THEN 0.0 ELSE (degrees(atan2(ee, nn)) + 360) % 360 END AS dir_deg,
       sqrt(nn * nn + ee * ee) AS speed_kn
FROM true_wind
"""

CURRENT_VALUES = """
WITH state AS (
    SELECT vessel_id, ts AS nav_ts, lat, lng, cog_true, sog_kn FROM nav_track
    WHERE lat IS NOT NULL AND lng IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vessel_id ORDER BY ts DESC, rec_id) = 1
),
heading AS (
    SELECT vessel_id, ts AS heading_ts, heading_deg FROM gyro_seconds
    WHERE heading_deg IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vessel_id ORDER BY ts DESC, n DESC, heading_deg DESC) = 1
),
wind AS (
    SELECT vessel_id, ts AS wind_ts, angle_deg AS wind_angle_deg, speed_kn AS wind_speed_kn FROM wind_seconds
    WHERE angle_deg IS NOT NULL AND speed_kn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vessel_id ORDER BY ts DESC, n DESC, angle_deg DESC, speed_kn DESC) = 1
)
SELECT coalesce(s.vessel_id, h.vessel_id, w.vessel_id) AS vessel_id,
       s.nav_ts, s.lat, s.lng, s.cog_true, s.sog_kn,
       h.heading_ts, h.heading_deg, w.wind_ts, w.wind_angle_deg, w.wind_speed_kn
FROM state s
FULL JOIN heading h ON h.vessel_id = s.vessel_id
FULL JOIN wind w ON w.vessel_id = coalesce(s.vessel_id, h.vessel_id)
"""
