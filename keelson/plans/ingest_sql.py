"""Reference SQL (DuckDB dialect) for the sentence-level jobs of ``ingest``.

Each constant states, over the stored tables registered as views under their
own names, what the Spark job of the same name returns.  The tests run both
and compare; the Spark jobs never use these strings.
"""

from __future__ import annotations

# Optional sign, digits, optional fraction of at least one digit.
_PLAIN = r"'^[+-]?[0-9]+(\.[0-9]+)?$'"


def _num(expr: str) -> str:
    return f"CASE WHEN regexp_matches({expr}, {_PLAIN}) THEN CAST({expr} AS DOUBLE) END"


def _int(expr: str) -> str:
    return f"CASE WHEN regexp_matches({expr}, '^[0-9]+$') THEN TRY_CAST({expr} AS INTEGER) END"


def _f(n: int) -> str:
    """Field n (1-based, after the sentence id); NULL when missing."""
    return f"fields[{n}]"


# Every raw line framed: trimmed text, id, fields and the first failed check.
FRAMED = r"""
trimmed AS (
    SELECT seq, vessel_id, feed, recv_ts,
           regexp_replace(line, '^\s+|\s+$', '', 'g') AS s
    FROM nmea_lines
),
checked AS (
    SELECT *,
           length(s) AS n,
           regexp_extract(s, '^\$([^,]*)', 1) LIKE '%MWV' AS nosum,
           substr(s, -2, 2) AS pair
    FROM trimmed
),
bodies AS (
    SELECT *,
           CASE WHEN nosum THEN substr(s, 2) ELSE substr(s, 2, n - 4) END AS body
    FROM checked
),
xsums AS (
    SELECT *,
           CASE WHEN n >= 7 AND NOT nosum THEN
               list_reduce(list_transform(string_split(body, ''), lambda c: ascii(c)), lambda a, b: xor(a, b))
           END AS xsum,
           CASE WHEN regexp_matches(pair, '^[0-9A-Fa-f]{2}$') THEN
               16 * (strpos('0123456789ABCDEF', upper(substr(pair, 1, 1))) - 1)
                  + (strpos('0123456789ABCDEF', upper(substr(pair, 2, 1))) - 1)
           END AS given
    FROM bodies
),
framed AS (
    SELECT seq, vessel_id, feed, recv_ts, body,
           CASE
               WHEN n = 0 THEN 'empty'
               WHEN n <= 6 THEN 'short'
               WHEN substr(s, 1, 1) <> '$' THEN 'no_dollar'
               WHEN nosum THEN NULL
               WHEN substr(s, -3, 1) <> '*' THEN 'no_checksum'
               WHEN given IS NULL OR given <> xsum THEN 'bad_checksum'
           END AS reject_reason
    FROM xsums
),
accepted AS (
    SELECT seq, vessel_id, feed, recv_ts,
           string_split(body, ',')[1] AS sentence_id,
           string_split(body, ',')[2:] AS fields
    FROM framed WHERE reject_reason IS NULL
)"""

FRAME_SENTENCES = f"""
WITH {FRAMED}
SELECT f.seq, f.vessel_id, f.feed, f.recv_ts, a.sentence_id, a.fields, f.reject_reason
FROM framed f LEFT JOIN accepted a USING (seq)
"""

QUARANTINE_LINES = f"""
WITH {FRAMED}
SELECT f.seq, l.vessel_id, l.feed, l.recv_ts, l.line, f.reject_reason
FROM framed f JOIN nmea_lines l USING (seq)
WHERE f.reject_reason IS NOT NULL
"""


def _degrees(value: str, hemi: str, neg: str) -> str:
    x = _num(value)
    dd = f"(floor({x} / 100) + ({x} - 100 * floor({x} / 100)) / 60)"
    return f"CASE WHEN {hemi} = '{neg}' THEN -{dd} ELSE {dd} END"


DECODE_POSITIONS = f"""
WITH {FRAMED}
SELECT seq, vessel_id, sentence_id,
       CASE WHEN sentence_id LIKE '%GLL' THEN {_degrees(_f(1), _f(2), 'S')}
            ELSE {_degrees(_f(3), _f(4), 'S')} END AS lat,
       CASE WHEN sentence_id LIKE '%GLL' THEN {_degrees(_f(3), _f(4), 'W')}
            ELSE {_degrees(_f(5), _f(6), 'W')} END AS lng
FROM accepted
WHERE sentence_id LIKE '%GLL' OR sentence_id LIKE '%RMC'
"""

DECODE_MOTION = f"""
WITH {FRAMED}
SELECT seq, vessel_id, sentence_id,
       CASE WHEN sentence_id LIKE '%VTG' THEN {_num(_f(1))} ELSE {_num(_f(8))} END AS cog_true,
       CASE WHEN sentence_id LIKE '%VTG' THEN {_num(_f(3))} END AS cog_mag,
       CASE WHEN sentence_id LIKE '%VTG' THEN {_num(_f(5))} ELSE {_num(_f(7))} END AS sog_kn,
       CASE WHEN sentence_id LIKE '%VTG' THEN {_num(_f(7))} END AS sog_kmh,
       CASE WHEN sentence_id LIKE '%RMC' THEN
            CASE WHEN {_f(11)} = 'W' THEN -{_num(_f(10))} ELSE {_num(_f(10))} END END AS mag_var
FROM accepted
WHERE sentence_id LIKE '%VTG' OR sentence_id LIKE '%RMC'
"""

DECODE_FIX_QUALITY = f"""
WITH {FRAMED}
SELECT seq, vessel_id,
       {_int(_f(6))} AS fix_quality, {_int(_f(7))} AS n_sats,
       {_num(_f(8))} AS hdop, {_num(_f(9))} AS alt_m
FROM accepted
WHERE sentence_id LIKE '%GGA'
"""

DECODE_DEPTH = f"""
WITH {FRAMED}
SELECT seq, vessel_id, right(sentence_id, 3) AS kind,
       CASE WHEN sentence_id LIKE '%DPT' THEN {_num(_f(1))} ELSE {_num(_f(3))} END AS depth_m
FROM accepted
WHERE sentence_id LIKE '%DPT' OR sentence_id LIKE '%DBT'
   OR sentence_id LIKE '%DBS' OR sentence_id LIKE '%DBK'
"""

DECODE_WATER_TEMP = f"""
WITH {FRAMED}
SELECT seq, vessel_id,
       CASE WHEN coalesce(starts_with({_f(2)}, 'F'), false)
            THEN ({_num(_f(1))} - 32) * 5 / 9 ELSE {_num(_f(1))} END AS temp_c
FROM accepted
WHERE sentence_id LIKE '%MTW'
"""

# ZDA clock: hhmmss from field 1, then day, month, four-digit year.
_CLOCK = f"""
CASE WHEN regexp_matches(substr({_f(1)}, 1, 6), '^[0-9]{{6}}$')
      AND regexp_matches({_f(2)}, '^[0-9]+$') AND regexp_matches({_f(3)}, '^[0-9]+$')
      AND regexp_matches({_f(4)}, '^[0-9]{{4}}$')
THEN try_cast(
    lpad({_f(4)}, 4, '0') || '-' || lpad({_f(3)}, 2, '0') || '-' || lpad({_f(2)}, 2, '0') || ' '
    || substr({_f(1)}, 1, 2) || ':' || substr({_f(1)}, 3, 2) || ':' || substr({_f(1)}, 5, 2)
    AS TIMESTAMP)
END"""

DECODE_CLOCK = f"""
WITH {FRAMED}
SELECT seq, vessel_id, feed, timezone('UTC', {_CLOCK}) AS gps_ts
FROM accepted
WHERE sentence_id LIKE '%ZDA'
"""

DECODE_HEADING = f"""
WITH {FRAMED}
SELECT seq, vessel_id, feed, recv_ts, {_num(_f(1))} AS heading_deg
FROM accepted
WHERE sentence_id LIKE '%HDT'
"""

DECODE_WIND = f"""
WITH {FRAMED}
SELECT seq, vessel_id, recv_ts, {_num(_f(1))} AS angle_deg, {_num(_f(3))} AS speed_kn
FROM accepted
WHERE sentence_id LIKE '%MWV' AND {_f(4)} = 'N' AND {_f(5)} = 'A'
"""

SENTENCE_TIMING = f"""
WITH {FRAMED},
marked AS (
    SELECT l.seq, l.vessel_id, l.feed, l.recv_ts,
           CASE WHEN a.sentence_id LIKE '%RMC' THEN l.recv_ts END AS rmc_ts,
           a.sentence_id LIKE '%RMC' AS is_rmc,
           count(CASE WHEN a.sentence_id LIKE '%RMC' THEN 1 END) OVER (
               PARTITION BY l.vessel_id, l.feed ORDER BY l.seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n_rmc_before
    FROM nmea_lines l LEFT JOIN accepted a USING (seq)
),
with_prev AS (
    SELECT *,
           lag(recv_ts) OVER (PARTITION BY vessel_id, feed ORDER BY seq) AS prev_ts
    FROM marked
),
rmc_times AS (
    SELECT vessel_id, feed, recv_ts AS last_rmc_ts,
           row_number() OVER (PARTITION BY vessel_id, feed ORDER BY seq) AS k
    FROM marked WHERE is_rmc
)
SELECT w.seq, w.vessel_id, w.feed,
       (epoch_us(w.recv_ts) - epoch_us(w.prev_ts)) / 1e6 AS since_prev_s,
       (epoch_us(w.recv_ts) - epoch_us(r.last_rmc_ts)) / 1e6 AS since_rmc_s
FROM with_prev w
LEFT JOIN rmc_times r
  ON r.vessel_id = w.vessel_id AND r.feed = w.feed AND r.k = w.n_rmc_before
"""

FEED_OUTAGES = """
WITH ordered AS (
    SELECT vessel_id, feed, recv_ts,
           lead(recv_ts) OVER (PARTITION BY vessel_id, feed ORDER BY recv_ts, seq) AS next_ts
    FROM nmea_lines WHERE recv_ts IS NOT NULL
)
SELECT vessel_id, feed, recv_ts AS gap_start, next_ts AS gap_end,
       (epoch_us(next_ts) - epoch_us(recv_ts)) / 1e6 AS gap_s
FROM ordered
WHERE (epoch_us(next_ts) - epoch_us(recv_ts)) / 1e6 > 30
"""

STREAM_FEED_ALARMS = """
WITH times AS (SELECT DISTINCT vessel_id, feed, recv_ts FROM nmea_lines WHERE recv_ts IS NOT NULL),
ordered AS (
    SELECT *, lead(recv_ts) OVER (PARTITION BY vessel_id, feed ORDER BY recv_ts) AS next_ts FROM times
)
SELECT vessel_id, feed, recv_ts AS last_ts, recv_ts + INTERVAL 30 SECOND AS alarm_ts, next_ts AS resumed_ts
FROM ordered
WHERE coalesce(next_ts, (SELECT max(recv_ts) FROM times)) > recv_ts + INTERVAL 30 SECOND
"""

# Valid anemometer samples: trimmed line starting with '$', id ending MWV,
# knots with status A, numeric angle and speed, a receive time.
_WIND_SAMPLES = f"""
wraw AS (
    SELECT vessel_id, recv_ts, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS s
    FROM nmea_lines WHERE feed = 'wind' AND recv_ts IS NOT NULL
),
wparts AS (
    SELECT vessel_id, recv_ts, string_split(substr(s, 2), ',') AS p
    FROM wraw WHERE substr(s, 1, 1) = '$'
),
samples AS (
    SELECT vessel_id, recv_ts,
           {_num('p[2]')} AS a, {_num('p[4]')} AS sp
    FROM wparts
    WHERE p[1] LIKE '%MWV' AND p[5] = 'N' AND p[6] = 'A'
),
wsec AS (
    SELECT vessel_id,
           timezone('UTC', make_timestamp((epoch_us(recv_ts) // 1000000 + 1) * 1000000)) AS ts,
           a, sp
    FROM samples WHERE a IS NOT NULL AND sp IS NOT NULL
)"""

WIND_LOG_TO_SECONDS = f"""
WITH {_WIND_SAMPLES},
sums AS (
    SELECT vessel_id, ts, count(*)::INTEGER AS n,
           sum(sp * cos(radians(a))) AS nn, sum(sp * sin(radians(a))) AS ee
    FROM wsec GROUP BY vessel_id, ts
)
SELECT vessel_id, ts, n,
       CASE WHEN nn = 0 AND ee = 0 THEN 0.0
            ELSE (degrees(atan2(ee, nn)) + 360) % 360 END AS angle_deg,
       sqrt(nn * nn + ee * ee) / n AS speed_kn
FROM sums
"""

WIND_GUST_SUMMARY = f"""
WITH {_WIND_SAMPLES},
sums AS (
    SELECT vessel_id, ts, count(*)::INTEGER AS n, avg(sp) AS mean_speed_kn,
           max(sp) AS max_speed_kn,
           sum(sp * cos(radians(a))) AS nn, sum(sp * sin(radians(a))) AS ee
    FROM wsec GROUP BY vessel_id, ts
)
SELECT vessel_id, ts, n, mean_speed_kn, max_speed_kn,
       CASE WHEN nn = 0 AND ee = 0 THEN 0.0
            ELSE (degrees(atan2(ee, nn)) + 360) % 360 END AS dir_deg
FROM sums
"""

HEADING_LOG_TO_SECONDS = f"""
WITH {FRAMED},
samples AS (
    SELECT vessel_id, timezone('UTC', make_timestamp((epoch_us(recv_ts) // 1000000 + 1) * 1000000)) AS ts, {_num(_f(1))} AS h
    FROM accepted
    WHERE feed = 'gyro' AND sentence_id LIKE '%HDT' AND recv_ts IS NOT NULL
),
sums AS (
    SELECT vessel_id, ts, count(*)::INTEGER AS n,
           sum(sin(radians(h))) AS ss, sum(cos(radians(h))) AS cc
    FROM samples WHERE h IS NOT NULL GROUP BY vessel_id, ts
)
SELECT vessel_id, ts, n,
       CASE WHEN ss = 0 AND cc = 0 THEN 0.0
            ELSE (degrees(atan2(ss, cc)) + 360) % 360 END AS heading_deg
FROM sums
"""

# Capture feed: accepted HDT samples and ZDA clocks in seq order; each ZDA
# closes the burst of samples since the previous one.
_BURSTS = f"""
cap AS (
    SELECT seq, vessel_id, sentence_id,
           CASE WHEN sentence_id LIKE '%HDT' THEN {_num(_f(1))} END AS h,
           CASE WHEN sentence_id LIKE '%ZDA' THEN {_CLOCK} END AS clock
    FROM accepted
    WHERE feed = 'capture' AND (sentence_id LIKE '%HDT' OR sentence_id LIKE '%ZDA')
),
numbered AS (
    SELECT *,
           count(CASE WHEN sentence_id LIKE '%ZDA' THEN 1 END) OVER (
               PARTITION BY vessel_id ORDER BY seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS zda_before
    FROM cap
),
zdas AS (
    SELECT vessel_id, seq AS zda_seq, clock,
           row_number() OVER (PARTITION BY vessel_id ORDER BY seq) AS k
    FROM cap WHERE sentence_id LIKE '%ZDA'
),
hdts AS (
    SELECT seq, vessel_id, h, zda_before,
           row_number() OVER (PARTITION BY vessel_id, zda_before ORDER BY seq) - 1 AS k_in_burst,
           first_value(h) OVER (PARTITION BY vessel_id, zda_before ORDER BY seq) AS first_h
    FROM numbered WHERE sentence_id LIKE '%HDT' AND h IS NOT NULL
)"""

HEADING_BY_BURST = f"""
WITH {FRAMED}, {_BURSTS},
closed AS (
    SELECT z.vessel_id, z.zda_seq, z.clock AS ts, h.seq, h.h, h.first_h
    FROM hdts h JOIN zdas z ON z.vessel_id = h.vessel_id AND z.k = h.zda_before + 1
)
SELECT vessel_id, zda_seq, timezone('UTC', ts) AS ts, count(*)::INTEGER AS n,
       arg_min(h, seq) AS first_deg, arg_max(h, seq) AS last_deg,
       ((arg_min(h, seq) + avg(((h - first_h + 180) % 360 + 360) % 360 - 180)) % 360 + 360) % 360 AS mean_deg
FROM closed
GROUP BY vessel_id, zda_seq, ts
"""

STAMP_BURST_SAMPLES = f"""
WITH {FRAMED}, {_BURSTS}
SELECT h.seq, h.vessel_id, h.h AS heading_deg,
       timezone('UTC', z.clock + to_milliseconds(25 * h.k_in_burst)) AS sample_ts
FROM hdts h LEFT JOIN zdas z ON z.vessel_id = h.vessel_id AND z.k = h.zda_before
"""

REPAIR_WEEK_ROLLOVER = """
SELECT rec_id, vessel_id,
       CASE WHEN year(timezone('UTC', ts)) < 2009
            THEN timezone('UTC', timezone('UTC', ts) + INTERVAL 7168 DAY) ELSE ts END AS ts,
       year(timezone('UTC', ts)) < 2009 AS repaired
FROM nav_track
"""

ARCHIVE_RAW_LINES = """
SELECT seq, vessel_id, feed, recv_ts, line, CAST(timezone('UTC', recv_ts) AS DATE) AS day
FROM nmea_lines
"""


def _register(setter: str, value: str) -> str:
    """The value of the latest sentence (so far, in seq order) that sets a register."""
    return (
        f"(last_value(CASE WHEN {setter} THEN struct_pack(v := {value}) END IGNORE NULLS) "
        f"OVER (PARTITION BY vessel_id, feed ORDER BY seq "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)).v"
    )


_GLL = "sentence_id LIKE '%GLL'"
_RMC = "sentence_id LIKE '%RMC'"
_VTG = "sentence_id LIKE '%VTG'"
_GGA = "sentence_id LIKE '%GGA'"

NAV_LOG_TO_TRACK = f"""
WITH {FRAMED},
registers AS (
    SELECT seq, vessel_id, feed, sentence_id,
           CASE WHEN sentence_id LIKE '%ZDA' THEN {_CLOCK} END AS clock,
           {_register(f"{_GLL} OR {_RMC}", f"CASE WHEN {_GLL} THEN {_degrees(_f(1), _f(2), 'S')} ELSE {_degrees(_f(3), _f(4), 'S')} END")} AS lat,
           {_register(f"{_GLL} OR {_RMC}", f"CASE WHEN {_GLL} THEN {_degrees(_f(3), _f(4), 'W')} ELSE {_degrees(_f(5), _f(6), 'W')} END")} AS lng,
           {_register("sentence_id LIKE '%DPT'", _num(_f(1)))} AS depth_m,
           {_register("sentence_id LIKE '%MTW'", f"CASE WHEN coalesce(starts_with({_f(2)}, 'F'), false) THEN ({_num(_f(1))} - 32) * 5 / 9 ELSE {_num(_f(1))} END")} AS temp_c,
           {_register(_GGA, _int(_f(6)))} AS fix_quality,
           {_register(_GGA, _int(_f(7)))} AS n_sats,
           {_register(_GGA, _num(_f(8)))} AS hdop,
           {_register(_GGA, _num(_f(9)))} AS alt_m,
           {_register(f"{_VTG} OR {_RMC}", f"CASE WHEN {_VTG} THEN {_num(_f(1))} ELSE {_num(_f(8))} END")} AS cog_true,
           {_register(_VTG, _num(_f(3)))} AS cog_mag,
           {_register(f"{_VTG} OR {_RMC}", f"CASE WHEN {_VTG} THEN {_num(_f(5))} ELSE {_num(_f(7))} END")} AS sog_kn,
           {_register(_VTG, _num(_f(7)))} AS sog_kmh,
           {_register(_RMC, f"CASE WHEN {_f(11)} = 'W' THEN -{_num(_f(10))} ELSE {_num(_f(10))} END")} AS mag_var
    FROM accepted
    WHERE feed IN ('nav', 'capture')
),
emitted AS (
    SELECT *,
           timezone('UTC', CASE WHEN year(clock) < 2009 THEN clock + INTERVAL 7168 DAY ELSE clock END) AS ts
    FROM registers
    WHERE sentence_id LIKE '%ZDA' AND clock IS NOT NULL
)
SELECT vessel_id, ts, lat, lng, depth_m, temp_c, fix_quality, n_sats, hdop, alt_m,
       cog_true, cog_mag, sog_kn, sog_kmh, mag_var
FROM emitted
QUALIFY row_number() OVER (PARTITION BY vessel_id, ts ORDER BY seq) = 1
"""

STREAM_SENSOR_MEANS = f"""
SELECT vessel_id, 'heading' AS kind, ts, n, heading_deg AS value_deg, CAST(NULL AS DOUBLE) AS speed_kn
FROM ({HEADING_LOG_TO_SECONDS})
UNION ALL
SELECT vessel_id, 'wind', ts, n, angle_deg, speed_kn
FROM ({WIND_LOG_TO_SECONDS})
"""

TAIL_SENTENCES = """
WITH cursor AS (
    SELECT seq FROM (
        SELECT seq, row_number() OVER (ORDER BY seq) AS r, count(*) OVER () AS n FROM nmea_lines
    ) WHERE r = (n + 1) // 2
)
SELECT seq, vessel_id, feed, recv_ts, line FROM nmea_lines
WHERE seq > (SELECT seq FROM cursor)
"""
