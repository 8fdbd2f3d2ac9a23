"""Reference SQL (DuckDB dialect) for the reports; the tests run both and compare."""

from __future__ import annotations

from keelson.plans.ingest_sql import DECODE_CLOCK, NAV_LOG_TO_TRACK
from keelson.plans.mapping_sql import MERGED
from keelson.plans.track_sql import CLEAN_SOUNDINGS_UPDATE, GATE, SECONDS, SONDE_READINGS, TRUE_WIND_UPDATE

# Every logged second with the first second of its cruise.
_CRUISES = """
stepped AS (
    SELECT *, lag(s) OVER (PARTITION BY vessel_id ORDER BY s) AS prev_s FROM logged
),
cruises AS (
    SELECT *, max(CASE WHEN prev_s IS NULL OR s - prev_s > 3600 THEN s END)
                  OVER (PARTITION BY vessel_id ORDER BY s) AS cruise_s
    FROM stepped
)"""

TRACK_GAPS_FILLED = f"""
WITH logged AS (SELECT DISTINCT vessel_id, epoch_us(ts) // 1000000 AS s FROM nav_track), {_CRUISES}
SELECT vessel_id, to_timestamp(cruise_s) AS cruise_start, to_timestamp(unnest(range(prev_s + 1, s))) AS ts
FROM cruises WHERE cruise_s < s AND s - prev_s > 1
"""

CRUISE_REPORT = f"""
WITH {SECONDS},
logged AS (SELECT vessel_id, ts, lat, lng, epoch_us(ts) // 1000000 AS s FROM seconds), {_CRUISES},
placed AS (
    SELECT *, radians(CAST(lat AS DOUBLE)) AS p, radians(CAST(lng AS DOUBLE)) AS l,
           lag(radians(CAST(lat AS DOUBLE))) OVER w AS p0, lag(radians(CAST(lng AS DOUBLE))) OVER w AS l0
    FROM cruises WHERE lat IS NOT NULL AND lng IS NOT NULL
    WINDOW w AS (PARTITION BY vessel_id, cruise_s ORDER BY s)
),
sailed AS (
    SELECT vessel_id, cruise_s,
           sum(2 * 6371 * asin(sqrt(least(1, sin((p - p0) / 2) ** 2 + cos(p) * cos(p0) * sin((l - l0) / 2) ** 2)))) AS km
    FROM placed WHERE p0 IS NOT NULL GROUP BY ALL
),
headings AS (SELECT DISTINCT vessel_id, ts, 1 AS h FROM gyro_seconds WHERE heading_deg IS NOT NULL),
winds AS (SELECT DISTINCT vessel_id, ts, 1 AS w FROM wind_seconds WHERE angle_deg IS NOT NULL AND speed_kn IS NOT NULL),
true_winds AS (SELECT vessel_id, ts, 1 AS t FROM ({TRUE_WIND_UPDATE})),
soundings AS (SELECT vessel_id, ts, depth_m FROM ({CLEAN_SOUNDINGS_UPDATE}))
SELECT c.vessel_id, to_timestamp(c.cruise_s) AS cruise_start, max(c.ts) AS cruise_end, count(*) AS n,
       count(h) AS n_heading, count(w) AS n_wind, count(t) AS n_true_wind, count(depth_m) AS n_soundings,
       max(depth_m) AS max_depth_m, coalesce(any_value(km), 0) AS distance_km
FROM cruises c
LEFT JOIN headings USING (vessel_id, ts) LEFT JOIN winds USING (vessel_id, ts)
LEFT JOIN true_winds USING (vessel_id, ts) LEFT JOIN soundings USING (vessel_id, ts)
LEFT JOIN sailed d ON d.vessel_id = c.vessel_id AND d.cruise_s = c.cruise_s
GROUP BY c.vessel_id, c.cruise_s
"""

CLOCK_OFFSETS = f"""
WITH clocks AS ({DECODE_CLOCK}),
offsets AS (
    SELECT c.vessel_id, date_trunc('hour', l.recv_ts) AS hour_start, epoch_us(l.recv_ts) - epoch_us(c.gps_ts) AS us
    FROM clocks c JOIN nmea_lines l USING (seq)
    WHERE c.gps_ts IS NOT NULL AND l.recv_ts IS NOT NULL
)
SELECT vessel_id, hour_start, count(*) AS n, min(us) / 1e6 AS min_offset_s,
       median(us) / 1e6 AS median_offset_s, max(us) / 1e6 AS max_offset_s
FROM offsets GROUP BY ALL
"""

CHART_DEPTH_CHANGES = f"""
WITH RECURSIVE {MERGED},
cells AS (
    SELECT CAST(round(lat * 2000) AS BIGINT) AS iy, CAST(round(lng * 2000) AS BIGINT) AS ix,
           count(*) FILTER (source = 'chart') AS n_chart, count(*) FILTER (source = 'vessel') AS n_survey,
           CAST(sum(depth_m) FILTER (source = 'chart') * 100 AS HUGEINT) AS chart_cm,
           CAST(sum(depth_m) FILTER (source = 'vessel') * 100 AS HUGEINT) AS survey_cm, max(ts) AS last_ts
    FROM merged WHERE lat IS NOT NULL AND lng IS NOT NULL AND depth_m IS NOT NULL
    GROUP BY ALL
),
both_kinds AS (
    SELECT *, survey_cm * n_chart - chart_cm * n_survey AS diff, CAST(n_chart AS HUGEINT) * n_survey AS per
    FROM cells WHERE n_chart > 0 AND n_survey > 0
)
SELECT iy, ix, n_chart, chart_cm / 100 / n_chart AS chart_depth_m, n_survey, survey_cm / 100 / n_survey AS survey_depth_m,
       CAST(sign(diff) * ((2 * abs(diff) + per) // (2 * per)) / 100 AS DECIMAL(8, 2)) AS change_m, last_ts
FROM both_kinds
"""

WATER_QUALITY_BY_DAY = f"""
WITH firsts AS (
    SELECT rec_id FROM nav_track QUALIFY row_number() OVER (PARTITION BY vessel_id, ts ORDER BY rec_id) = 1
),
readings AS (
    SELECT r.*, CASE WHEN value <> -99999 THEN value END AS usable
    FROM ({SONDE_READINGS}) r SEMI JOIN firsts USING (rec_id) WHERE field_id > 0
)
SELECT vessel_id, CAST(ts AS DATE) AS day, field_id, any_value(description) AS description, count(*) AS n,
       count(usable) AS n_valid, min(usable) AS min_value, max(usable) AS max_value, avg(usable) AS mean_value
FROM readings GROUP BY vessel_id, CAST(ts AS DATE), field_id
"""

LOG_TO_DEPTH_GRID = f"""
WITH RECURSIVE logged AS ({NAV_LOG_TO_TRACK}),
nav_track AS (
    SELECT vessel_id, ts, 1 AS rec_id, CAST(round(lat, 7) AS DECIMAL(10, 7)) AS lat,
           CAST(round(lng, 7) AS DECIMAL(10, 7)) AS lng, CAST(round(depth_m, 2) AS DECIMAL(6, 2)) AS depth_m
    FROM logged
), {GATE}
SELECT CAST(round(lat * 10000) AS BIGINT) AS iy, CAST(round(lng * 10000) AS BIGINT) AS ix, count(*) AS n,
       CAST(sum(depth_m) AS DOUBLE) / count(*) AS mean_depth_m, max(ts) AS max_ts
FROM kept WHERE lat IS NOT NULL AND lng IS NOT NULL
GROUP BY ALL
"""

WEATHER_REPORTS = f"""
WITH wind AS (
    SELECT *, (epoch_us(ts) // 1000000 + 3599) // 3600 * 3600 AS due, epoch_us(ts) // 1000000 AS s FROM ({TRUE_WIND_UPDATE})
),
ship AS (
    SELECT *, (epoch_us(ts) // 1000000 + 3599) // 3600 * 3600 AS due FROM nav_track
    WHERE (epoch_us(ts) // 1000000 + 3599) // 3600 * 3600 - epoch_us(ts) // 1000000 < 600
),
places AS (
    SELECT vessel_id, due, lat, lng FROM ship WHERE lat IS NOT NULL AND lng IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vessel_id, due ORDER BY ts DESC, rec_id) = 1
),
warmth AS (
    SELECT vessel_id, due, temp_c FROM ship WHERE temp_c IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vessel_id, due ORDER BY ts DESC, rec_id) = 1
),
means AS (
    SELECT vessel_id, due, count(*) AS n, sum(speed_kn * cos(radians(dir_deg))) AS north,
           sum(speed_kn * sin(radians(dir_deg))) AS east, max(speed_kn) AS gust_kn
    FROM wind WHERE due - s < 600 GROUP BY ALL
)
SELECT vessel_id, to_timestamp(due) AS report_ts, n,
       (degrees(atan2(east, north)) + 360) % 360 AS dir_deg, sqrt(north * north + east * east) / n AS speed_kn, gust_kn, temp_c, lat, lng
FROM means LEFT JOIN places USING (vessel_id, due) LEFT JOIN warmth USING (vessel_id, due)
"""

REPEAT_SOUNDINGS = f"""
WITH placed AS (
    SELECT CAST(round(lat * 2000) AS BIGINT) AS iy, CAST(round(lng * 2000) AS BIGINT) AS ix, vessel_id, ts, depth_m,
           epoch_us(ts) // 1000000 AS s
    FROM ({CLEAN_SOUNDINGS_UPDATE}) WHERE lat IS NOT NULL AND lng IS NOT NULL
),
paused AS (
    SELECT *, coalesce(s - lag(s) OVER (PARTITION BY iy, ix, vessel_id ORDER BY s) > 600, false) AS fresh FROM placed
),
numbered AS (
    SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY iy, ix, vessel_id ORDER BY s) AS visit FROM paused
),
visits AS (
    SELECT iy, ix, vessel_id, visit, min(ts) AS start_ts, CAST(sum(depth_m) * 100 AS HUGEINT) AS cm, count(*) AS n FROM numbered GROUP BY ALL
),
pairs AS (
    SELECT *, lead(vessel_id) OVER w AS next_vessel_id, lead(start_ts) OVER w AS next_start_ts, lead(cm) OVER w AS next_cm, lead(n) OVER w AS next_n
    FROM visits WINDOW w AS (PARTITION BY iy, ix ORDER BY start_ts, vessel_id)
)
SELECT iy, ix, start_ts, vessel_id, cm / 100 / n AS depth_m, next_vessel_id, next_start_ts, next_cm / 100 / next_n AS next_depth_m,
       sign(next_cm * n - cm * next_n) * ((2 * abs(next_cm * n - cm * next_n) + n * next_n) // (2 * n * next_n)) / 100 AS change_m
FROM pairs WHERE next_start_ts IS NOT NULL
"""

WATER_QUALITY_ATLAS = f"""
WITH {SECONDS},
readings AS (SELECT * FROM ({SONDE_READINGS}) WHERE field_id > 0 AND value IS NOT NULL AND value <> -99999),
first_rows AS (SELECT rec_id, vessel_id, ts, lat, lng FROM seconds)
SELECT r.field_id, CAST(date_trunc('month', p.ts) AS DATE) AS month, CAST(round(p.lat * 10000) AS BIGINT) AS iy,
       CAST(round(p.lng * 10000) AS BIGINT) AS ix, any_value(r.description) AS description, count(*) AS n, avg(r.value) AS mean_value, max(p.ts) AS last_ts
FROM first_rows p JOIN first_rows later ON later.vessel_id = p.vessel_id AND later.ts = p.ts + INTERVAL 2 SECOND
JOIN readings r ON r.rec_id = later.rec_id
WHERE p.lat IS NOT NULL AND p.lng IS NOT NULL
GROUP BY 1, 2, 3, 4
"""
