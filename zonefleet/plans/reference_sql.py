"""Reference SQL for DuckDB: independent statements of what some jobs return.

The tests run each statement over the same Parquet tables (registered as
views named after them) and compare the rows with the Spark job's result.
The statements are written differently from the Spark plans on purpose: the
zone test uses a bounding-box join and the crossing abscissa, sessions walk
each key's pings with a recursive CTE.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

CLEAN_PINGS_CTE = """
clean AS (
  SELECT row_number() OVER () AS pid, driver, ts, latitude, longitude, accuracy_m, received_at, batch_file
  FROM pings
  WHERE driver IS NOT NULL AND ts IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
)"""

# Clean pings with the first (smallest zone_pos) zone strictly containing them.
ZONE_ASSIGNMENT_CTE = CLEAN_PINGS_CTE + """,
edges AS (
  SELECT zone_pos, id_zone, polygon[i].lng AS x1, polygon[i].lat AS y1,
         polygon[i + 1].lng AS x2, polygon[i + 1].lat AS y2
  FROM (SELECT zone_pos, id_zone, polygon, unnest(range(1, len(polygon))) AS i FROM zones)
),
boxes AS (
  SELECT zone_pos, min(least(y1, y2)) AS lo_y, max(greatest(y1, y2)) AS hi_y,
         min(least(x1, x2)) AS lo_x, max(greatest(x1, x2)) AS hi_x
  FROM edges GROUP BY zone_pos
),
candidates AS (
  SELECT c.pid, b.zone_pos, c.latitude AS y, c.longitude AS x
  FROM clean c JOIN boxes b
    ON c.latitude BETWEEN b.lo_y AND b.hi_y AND c.longitude BETWEEN b.lo_x AND b.hi_x
  WHERE isfinite(c.latitude) AND isfinite(c.longitude)
),
tests AS (
  SELECT k.pid, e.zone_pos, e.id_zone,
         bool_or((e.x2 - e.x1) * (k.y - e.y1) = (e.y2 - e.y1) * (k.x - e.x1)
                 AND k.x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                 AND k.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge,
         sum(CASE WHEN (e.y1 > k.y) <> (e.y2 > k.y)
                   AND k.x < e.x1 + (k.y - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
                  THEN 1 ELSE 0 END) AS crossings
  FROM candidates k JOIN edges e USING (zone_pos)
  GROUP BY k.pid, e.zone_pos, e.id_zone
),
first_zone AS (
  SELECT pid, arg_min(id_zone, zone_pos) AS id_zone
  FROM tests WHERE NOT on_edge AND crossings % 2 = 1 GROUP BY pid
),
assigned AS (
  SELECT c.driver, c.ts, f.id_zone, c.latitude, c.longitude, c.accuracy_m, c.received_at, c.batch_file
  FROM clean c LEFT JOIN first_zone f USING (pid)
)"""

ASSIGN_ZONES_SQL = "WITH " + ZONE_ASSIGNMENT_CTE + "\nSELECT * FROM assigned"

MAP_TO_ZONE_SQL = "WITH " + ZONE_ASSIGNMENT_CTE + "\nSELECT * FROM assigned WHERE id_zone IS NOT NULL"

# Anchored 10-minute driver-zone sessions with an inclusive end.
DRIVER_ZONE_SESSIONS_CTE = ZONE_ASSIGNMENT_CTE + """,
ordered AS (
  SELECT driver, id_zone, ts, epoch_us(ts) // 1000 AS ms,
         row_number() OVER (PARTITION BY driver, id_zone ORDER BY ts) AS rn
  FROM assigned WHERE id_zone IS NOT NULL
),
walk AS (
  SELECT driver, id_zone, rn, ts AS start_ts, ms AS start_ms FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.driver, o.id_zone, o.rn,
         CASE WHEN o.ms - w.start_ms <= 600000 THEN w.start_ts ELSE o.ts END,
         CASE WHEN o.ms - w.start_ms <= 600000 THEN w.start_ms ELSE o.ms END
  FROM walk w JOIN ordered o ON o.driver = w.driver AND o.id_zone = w.id_zone AND o.rn = w.rn + 1
),
sessions AS (
  SELECT driver, start_ts AS session_created_at, id_zone, CAST(count(*) AS INTEGER) AS count
  FROM walk GROUP BY driver, start_ts, id_zone
)"""

DRIVER_ZONE_SESSIONS_SQL = "WITH RECURSIVE " + DRIVER_ZONE_SESSIONS_CTE + "\nSELECT * FROM sessions"

MOST_ACTIVE_DRIVERS_SQL = "WITH RECURSIVE " + DRIVER_ZONE_SESSIONS_CTE + """
SELECT driver, session_created_at, id_zone, count FROM sessions
QUALIFY rank() OVER (PARTITION BY id_zone ORDER BY count DESC, driver DESC) = 1"""

TOP_SESSIONS_PER_ZONE_SQL = """
SELECT driver, session_created_at, id_zone, count FROM session_log
WHERE id_zone IS NOT NULL
QUALIFY rank() OVER (PARTITION BY id_zone ORDER BY count DESC, driver DESC) = 1"""

TOP_DRIVER_PER_ZONE_SQL = """
SELECT id_zone, driver, session_created_at, count FROM session_log
WHERE id_zone IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_zone
                           ORDER BY count DESC, driver DESC, session_created_at ASC) = 1"""

COMPACTED_SESSION_LOG_CTE = """
compacted AS (
  SELECT driver, session_created_at, id_zone, count, run_id, written_at FROM session_log
  QUALIFY row_number() OVER (PARTITION BY driver, session_created_at, id_zone
                             ORDER BY written_at DESC, run_id DESC, count DESC) = 1
)"""

DEDUPE_SESSION_LOG_SQL = "WITH " + COMPACTED_SESSION_LOG_CTE + "\nSELECT * FROM compacted"

DAILY_ZONE_WINNERS_SQL = "WITH " + COMPACTED_SESSION_LOG_CTE + """
SELECT CAST(timezone('UTC', session_created_at) AS DATE) AS day, id_zone, driver, session_created_at, count
FROM compacted WHERE id_zone IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY CAST(timezone('UTC', session_created_at) AS DATE), id_zone
                           ORDER BY count DESC, driver DESC, session_created_at ASC) = 1"""

LATE_ARRIVALS_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS pings,
       count(*) FILTER (WHERE received_at - ts > INTERVAL 1 HOUR) AS late_1h,
       count(*) FILTER (WHERE received_at - ts > INTERVAL 24 HOUR) AS late_24h,
       max(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS max_delay_s
FROM pings
WHERE driver IS NOT NULL AND ts IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND ts >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-16 00:00:00+00'
GROUP BY 1"""


CLEAN = """clean AS (
  SELECT * FROM pings
  WHERE driver IS NOT NULL AND ts IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
)"""

IN_FORTNIGHT = "ts >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-16 00:00:00+00'"


def _bucket(col: str, micros: int) -> str:
    return f"make_timestamp(CAST(floor(epoch_us({col}) / {micros}) AS BIGINT) * {micros})"


def _utc_date(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


ZONED = "WITH " + ZONE_ASSIGNMENT_CTE + ",\nzoned AS (SELECT * FROM assigned WHERE id_zone IS NOT NULL)\n"

TUMBLING_WINDOW_COUNTS_SQL = ZONED + f"""
SELECT driver, id_zone, {_bucket('ts', 600_000_000)} AS window_start, count(*) AS count
FROM zoned GROUP BY ALL"""

ZONE_HOURLY_PING_COUNTS_SQL = ZONED + f"""
SELECT id_zone, {_bucket('ts', 3_600_000_000)} AS hour, count(*) AS pings, count(DISTINCT driver) AS drivers
FROM zoned GROUP BY ALL"""

ZONE_PEAK_CONCURRENCY_SQL = ZONED + f"""
, per_slot AS (
  SELECT id_zone, {_bucket('ts', 300_000_000)} AS slot, count(DISTINCT driver) AS drivers FROM zoned GROUP BY ALL
)
SELECT id_zone, slot AS peak_slot_start, drivers AS peak_drivers FROM per_slot
QUALIFY row_number() OVER (PARTITION BY id_zone ORDER BY drivers DESC, slot) = 1"""

MOST_ACTIVE_DRIVER_BY_TOTAL_PINGS_SQL = ZONED + """
, per_driver AS (SELECT id_zone, driver, count(*) AS pings FROM zoned GROUP BY ALL)
SELECT id_zone, driver, pings FROM per_driver
QUALIFY row_number() OVER (PARTITION BY id_zone ORDER BY pings DESC, driver DESC) = 1"""

ZONE_HOUR_PIVOT_SQL = ZONED + "SELECT id_zone, " + ", ".join(
    f"count(*) FILTER (WHERE hour(timezone('UTC', ts)) = {h}) AS h{h:02d}" for h in range(24)
) + " FROM zoned GROUP BY id_zone"

DRIVER_DAILY_ACTIVITY_SQL = "WITH " + ZONE_ASSIGNMENT_CTE + f"""
SELECT driver, {_utc_date('ts')} AS day, count(*) AS pings, count(id_zone) AS zoned_pings,
       count(DISTINCT id_zone) AS distinct_zones, min(ts) AS first_ts, max(ts) AS last_ts
FROM assigned WHERE {IN_FORTNIGHT} GROUP BY ALL"""

ZONE_ENTRY_EVENTS_SQL = "WITH " + ZONE_ASSIGNMENT_CTE + """
, seq AS (
  SELECT driver, ts, id_zone,
         lag(id_zone) OVER w AS prev_zone, row_number() OVER w AS rn
  FROM assigned WINDOW w AS (PARTITION BY driver ORDER BY ts, latitude, longitude)
)
SELECT driver, ts, id_zone, CASE WHEN rn = 1 THEN NULL ELSE prev_zone END AS prev_zone FROM seq
WHERE id_zone IS NOT NULL AND (rn = 1 OR prev_zone IS DISTINCT FROM id_zone)"""

ZONE_TRANSITIONS_OD_SQL = ZONED + """
, seq AS (
  SELECT driver, ts, id_zone, lag(id_zone) OVER w AS prev_zone, lag(ts) OVER w AS prev_ts
  FROM zoned WINDOW w AS (PARTITION BY driver ORDER BY ts, latitude, longitude, id_zone)
)
SELECT prev_zone AS from_zone, id_zone AS to_zone, count(*) AS transitions, count(DISTINCT driver) AS drivers
FROM seq WHERE prev_zone IS NOT NULL AND prev_zone <> id_zone AND epoch_us(ts) - epoch_us(prev_ts) <= 1800000000
GROUP BY ALL"""

DRIVER_HOME_ZONE_SQL = "WITH " + ZONE_ASSIGNMENT_CTE + f"""
, firsts AS (
  SELECT driver, id_zone FROM assigned
  QUALIFY row_number() OVER (PARTITION BY driver, {_utc_date('ts')} ORDER BY ts, latitude, longitude) = 1
), days AS (SELECT driver, id_zone, count(*) AS days FROM firsts WHERE id_zone IS NOT NULL GROUP BY ALL)
SELECT driver, id_zone, days FROM days
QUALIFY row_number() OVER (PARTITION BY driver ORDER BY days DESC, id_zone) = 1"""

DRIVER_ZONE_DWELL_TIME_SQL = "WITH " + ZONE_ASSIGNMENT_CTE + f"""
, seq AS (
  SELECT driver, ts, id_zone, lag(id_zone) OVER w AS prev_zone, lag(ts) OVER w AS prev_ts
  FROM assigned WINDOW w AS (PARTITION BY driver ORDER BY ts, latitude, longitude)
)
SELECT driver, id_zone, {_utc_date('prev_ts')} AS day, sum((epoch_us(ts) - epoch_us(prev_ts)) / 1e6) AS dwell_s
FROM seq WHERE id_zone IS NOT NULL AND prev_zone = id_zone AND epoch_us(ts) - epoch_us(prev_ts) <= 300000000
GROUP BY ALL HAVING sum(epoch_us(ts) - epoch_us(prev_ts)) > 0"""

POINTS_IN_POLYGON_SQL = "WITH " + ZONE_ASSIGNMENT_CTE + """
SELECT c.driver, c.ts, c.latitude, c.longitude, t.zone_pos, t.id_zone
FROM tests t JOIN clean c USING (pid) WHERE NOT t.on_edge AND t.crossings % 2 = 1"""

BOUNDARY_PINGS_SQL = "WITH " + ZONE_ASSIGNMENT_CTE + """
, hits AS (SELECT pid, count(*) AS boundary_zones FROM tests WHERE on_edge GROUP BY pid)
SELECT c.driver, c.ts, c.latitude, c.longitude, CAST(h.boundary_zones AS INTEGER) AS boundary_zones, f.id_zone
FROM hits h JOIN clean c USING (pid) LEFT JOIN first_zone f USING (pid)"""

INVALID_COORDINATE_PINGS_SQL = "WITH " + CLEAN + """
SELECT driver, ts, latitude, longitude,
       CASE WHEN NOT isfinite(latitude) OR NOT isfinite(longitude) THEN 'non_finite'
            WHEN latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180 THEN 'out_of_range'
            WHEN latitude = 0 AND longitude = 0 THEN 'null_island' END AS reason
FROM clean
WHERE NOT isfinite(latitude) OR NOT isfinite(longitude)
   OR latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180
   OR (latitude = 0 AND longitude = 0)"""

CLOCK_SKEW_DRIVERS_SQL = "WITH " + CLEAN + """
SELECT driver, count(*) AS skewed_pings, max(epoch_us(ts) - epoch_us(received_at)) / 1e6 AS max_ahead_s
FROM clean WHERE received_at < ts GROUP BY driver"""

BATCH_FILE_AUDIT_SQL = """
WITH distinct_rows AS (
  SELECT batch_file, driver, ts, latitude, longitude, accuracy_m, received_at, count(*) AS n
  FROM pings GROUP BY ALL
)
SELECT batch_file, sum(n) AS rows,
       coalesce(sum(n) FILTER (WHERE driver IS NULL OR ts IS NULL OR latitude IS NULL OR longitude IS NULL), 0)
         AS null_rows,
       sum(n) - count(*) AS exact_repeats, min(ts) AS min_ts, max(ts) AS max_ts,
       min(received_at) AS min_received_at, max(received_at) AS max_received_at
FROM distinct_rows GROUP BY batch_file"""

DEDUPE_PINGS_SQL = "WITH " + CLEAN + """
SELECT * FROM clean
QUALIFY row_number() OVER (PARTITION BY driver, ts, latitude, longitude, accuracy_m
                           ORDER BY received_at, batch_file) = 1"""

CONVERT_TIMESTAMPS_SQL = "WITH " + CLEAN + """
, texts AS (SELECT driver, ts, strftime(timezone('UTC', ts), '%Y-%m-%dT%H:%M:%S.%gZ') AS ts_text FROM clean)
SELECT driver, ts, ts_text, strptime(ts_text, '%Y-%m-%dT%H:%M:%S.%gZ') AS ts_round_trip FROM texts"""

HEAVY_HITTER_DRIVERS_SQL = "WITH " + CLEAN + """
, counts AS (SELECT driver, count(*) AS pings FROM clean GROUP BY driver)
SELECT CAST(row_number() OVER (ORDER BY pings DESC, driver) AS INTEGER) AS rank, driver, pings,
       pings / (SELECT sum(pings) FROM counts) AS share
FROM counts ORDER BY pings DESC, driver LIMIT 10"""

ORDER_EVENTS_BY_KEY_SQL = "WITH " + CLEAN + """
SELECT driver, ts, rank() OVER (PARTITION BY driver ORDER BY ts) AS pos FROM clean"""

SESSIONS_BY_INACTIVITY_GAP_SQL = "WITH " + CLEAN + """
, flagged AS (
  SELECT driver, ts,
         CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 600000000 THEN 1 ELSE 0 END AS opens
  FROM clean WINDOW w AS (PARTITION BY driver ORDER BY ts)
), numbered AS (
  SELECT driver, ts, sum(opens) OVER (PARTITION BY driver ORDER BY ts, opens DESC
                                      ROWS UNBOUNDED PRECEDING) AS sid FROM flagged
)
SELECT driver, min(ts) AS session_start, max(ts) AS session_end, count(*) AS pings
FROM numbered GROUP BY driver, sid"""

IDLE_GAPS_SQL = "WITH " + CLEAN + """
, times AS (SELECT DISTINCT driver, ts FROM clean)
, seq AS (SELECT driver, lag(ts) OVER (PARTITION BY driver ORDER BY ts) AS gap_start, ts AS gap_end FROM times)
SELECT driver, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_s
FROM seq WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 1800000000"""

DRIVER_SESSIONS_CTE = ZONE_ASSIGNMENT_CTE + """,
dordered AS (
  SELECT driver, id_zone, ts, epoch_us(ts) // 1000 AS ms,
         row_number() OVER (PARTITION BY driver ORDER BY ts, id_zone) AS rn
  FROM assigned WHERE id_zone IS NOT NULL
),
dwalk AS (
  SELECT driver, rn, id_zone, ts AS start_ts, ms AS start_ms FROM dordered WHERE rn = 1
  UNION ALL
  SELECT o.driver, o.rn, o.id_zone,
         CASE WHEN o.ms - w.start_ms < 600000 THEN w.start_ts ELSE o.ts END,
         CASE WHEN o.ms - w.start_ms < 600000 THEN w.start_ms ELSE o.ms END
  FROM dwalk w JOIN dordered o ON o.driver = w.driver AND o.rn = w.rn + 1
),
dominant AS (
  SELECT driver, start_ts AS session_created_at, id_zone, CAST(count(*) AS INTEGER) AS count
  FROM dwalk GROUP BY driver, start_ts, id_zone
  QUALIFY row_number() OVER (PARTITION BY driver, start_ts ORDER BY count(*) DESC, id_zone DESC) = 1
)"""

SESSIONS_BY_DRIVER_SQL = "WITH RECURSIVE " + DRIVER_SESSIONS_CTE + """
SELECT driver, start_ts AS session_created_at, CAST(count(*) AS INTEGER) AS count FROM dwalk GROUP BY ALL"""

SESSION_DOMINANT_ZONE_SQL = "WITH RECURSIVE " + DRIVER_SESSIONS_CTE + "\nSELECT * FROM dominant"

MOST_ACTIVE_DRIVERS_DOCUMENTED_SQL = "WITH RECURSIVE " + DRIVER_SESSIONS_CTE + """
SELECT id_zone, driver, session_created_at, count FROM dominant
QUALIFY row_number() OVER (PARTITION BY id_zone ORDER BY count DESC, driver DESC, session_created_at) = 1"""

ZONE_LEADERBOARD_TOP3_SQL = "WITH " + COMPACTED_SESSION_LOG_CTE + """
, best AS (SELECT id_zone, driver, max(count) AS best_count FROM compacted WHERE id_zone IS NOT NULL GROUP BY ALL)
SELECT id_zone, CAST(row_number() OVER w AS INTEGER) AS rank, driver, best_count FROM best
WINDOW w AS (PARTITION BY id_zone ORDER BY best_count DESC, driver DESC)
QUALIFY row_number() OVER w <= 3"""

WINNER_CHANGES_SQL = "WITH " + COMPACTED_SESSION_LOG_CTE + f"""
, winners AS (
  SELECT {_utc_date('session_created_at')} AS day, id_zone, driver FROM compacted WHERE id_zone IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {_utc_date('session_created_at')}, id_zone
                             ORDER BY count DESC, driver DESC, session_created_at) = 1
)
SELECT w.id_zone, w.day, p.driver AS previous_driver, w.driver
FROM winners w JOIN winners p ON p.id_zone = w.id_zone AND p.day = w.day - INTERVAL 1 DAY
WHERE p.driver <> w.driver"""

EXPORT_LINES_CTE = """
parsed AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS text,
         line_no = min(line_no) OVER (PARTITION BY file_name) AS is_first
  FROM ping_csv_lines
),
fields AS (
  SELECT *, string_split(text, ',') AS f FROM parsed
),
unquoted AS (
  SELECT *, list_transform(f, lambda x: CASE WHEN length(x) >= 2 AND x LIKE '"%"' THEN x[2:-2] ELSE x END) AS u
  FROM fields
),
checked AS (
  SELECT *, CASE
      WHEN is_first OR text = '' THEN 'skipped'
      WHEN len(u) <> 4 THEN 'rejected'
      WHEN u[1] = '' OR u[2] = '' OR u[3] = '' OR u[4] = '' THEN 'rejected'
      WHEN NOT regexp_full_match(u[2], '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\.\\d{3}Z')
           OR try_strptime(u[2], '%Y-%m-%dT%H:%M:%S.%gZ') IS NULL THEN 'rejected'
      WHEN NOT regexp_full_match(u[3], '[+-]?(\\d+(\\.\\d*)?|\\.\\d+|NaN|Infinity)')
           OR NOT regexp_full_match(u[4], '[+-]?(\\d+(\\.\\d*)?|\\.\\d+|NaN|Infinity)') THEN 'rejected'
      ELSE 'kept' END AS status
  FROM unquoted
)"""

INGEST_PING_CSV_SQL = "WITH " + EXPORT_LINES_CTE + """
SELECT u[1] AS driver, timezone('UTC', try_strptime(u[2], '%Y-%m-%dT%H:%M:%S.%gZ')) AS ts,
       CAST(u[3] AS DOUBLE) AS latitude, CAST(u[4] AS DOUBLE) AS longitude
FROM checked WHERE status = 'kept'"""

UNIFIED_PING_HISTORY_SQL = "WITH " + EXPORT_LINES_CTE + """,
records AS (
  SELECT driver, date_trunc('milliseconds', ts) AS ts, latitude, longitude, 1 AS of_feed
  FROM pings WHERE driver IS NOT NULL AND ts IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  UNION ALL
  SELECT u[1], timezone('UTC', try_strptime(u[2], '%Y-%m-%dT%H:%M:%S.%gZ')), CAST(u[3] AS DOUBLE), CAST(u[4] AS DOUBLE), 0
  FROM checked WHERE status = 'kept'
)
SELECT driver, ts, latitude + 0.0 AS latitude, longitude + 0.0 AS longitude,
       count(*) FILTER (WHERE of_feed = 1) AS feed_records, count(*) FILTER (WHERE of_feed = 0) AS export_records
FROM records GROUP BY ALL"""

CSV_FILE_AUDIT_SQL = "WITH " + EXPORT_LINES_CTE + """
SELECT file_name, count(*) AS lines,
       coalesce(bool_or(is_first AND text = 'driver,timestamp,latitude,longitude'), false) AS header_ok,
       count(*) FILTER (WHERE NOT is_first AND text <> '') AS records,
       count(*) FILTER (WHERE status = 'kept') AS kept,
       count(*) FILTER (WHERE status = 'rejected') AS rejected
FROM checked GROUP BY file_name"""

ZONE_VOLUME_ANOMALIES_SQL = ZONED + f"""
, counts AS (
  SELECT id_zone, {_bucket('ts', 3_600_000_000)} AS hour, count(*) AS pings FROM zoned WHERE {IN_FORTNIGHT} GROUP BY ALL
), grid AS (
  SELECT z.id_zone, h.hour FROM (SELECT DISTINCT id_zone FROM counts) z,
       (SELECT unnest(generate_series(TIMESTAMP '2026-03-02', TIMESTAMP '2026-03-15 23:00:00', INTERVAL 1 HOUR)) AS hour) h
), filled AS (
  SELECT g.id_zone, g.hour, coalesce(c.pings, 0) AS pings FROM grid g LEFT JOIN counts c USING (id_zone, hour)
), stats AS (
  SELECT *, avg(pings) OVER w AS mean, stddev_pop(pings) OVER w AS std FROM filled
  WINDOW w AS (PARTITION BY id_zone, hour(hour))
)
SELECT id_zone, hour, pings, mean, std, (pings - mean) / std AS z FROM stats
WHERE std > 0 AND (pings - mean) / std > 3"""

DRIVER_DAILY_DISTANCE_SQL = "WITH " + CLEAN + f"""
, pts AS (
  SELECT DISTINCT driver, ts, latitude, longitude FROM clean
  WHERE {IN_FORTNIGHT} AND isfinite(latitude) AND isfinite(longitude)
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), seq AS (
  SELECT driver, ts, latitude, longitude, lag(ts) OVER w AS pts_prev, lag(latitude) OVER w AS plat,
         lag(longitude) OVER w AS plng
  FROM pts WINDOW w AS (PARTITION BY driver ORDER BY ts, latitude, longitude)
), legs AS (
  SELECT driver, ts, pts_prev, (epoch_us(ts) - epoch_us(pts_prev)) / 1e6 AS dt_s,
         2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians(latitude - plat) / 2), 2)
           + cos(radians(plat)) * cos(radians(latitude)) * pow(sin(radians(longitude - plng) / 2), 2)))) AS d_m
  FROM seq
)
SELECT driver, {_utc_date('ts')} AS day,
       sum(CASE WHEN pts_prev IS NOT NULL AND {_utc_date('ts')} = {_utc_date('pts_prev')}
                 AND dt_s > 0 AND dt_s <= 300 AND d_m / dt_s <= 70 THEN d_m ELSE 0 END) / 1000 AS distance_km
FROM legs GROUP BY ALL"""


SESSIONS_WITH_END_CTE = DRIVER_ZONE_SESSIONS_CTE + """,
spans AS (
  SELECT w.driver, w.start_ts AS session_created_at, w.id_zone, CAST(count(*) AS INTEGER) AS count,
         (max(epoch_us(o.ts)) - epoch_us(w.start_ts)) / 1e6 AS duration_s
  FROM walk w JOIN ordered o USING (driver, id_zone, rn) GROUP BY w.driver, w.start_ts, w.id_zone
)"""

SESSION_DURATION_STATS_SQL = "WITH RECURSIVE " + SESSIONS_WITH_END_CTE + """
SELECT id_zone, count(*) AS sessions, avg(duration_s) AS mean_duration_s, max(duration_s) AS max_duration_s,
       avg(count) AS mean_count FROM spans GROUP BY id_zone"""

ZONE_PEAK_HOUR_SQL = "WITH RECURSIVE " + DRIVER_ZONE_SESSIONS_CTE + """
, per_hour AS (
  SELECT id_zone, CAST(hour(timezone('UTC', session_created_at)) AS INTEGER) AS peak_hour, count(*) AS sessions
  FROM sessions GROUP BY ALL
)
SELECT * FROM per_hour QUALIFY row_number() OVER (PARTITION BY id_zone ORDER BY sessions DESC, peak_hour) = 1"""

SESSIONS_ROLLUP_SQL = "WITH RECURSIVE " + DRIVER_ZONE_SESSIONS_CTE + f"""
, cities AS (SELECT id_zone, min(city) AS city FROM zones GROUP BY id_zone)
, s AS (SELECT c.city, s.id_zone, {_utc_date('s.session_created_at')} AS day, s.count
        FROM sessions s JOIN cities c USING (id_zone))
SELECT city, id_zone, day, count(*) AS sessions, sum(count) AS pings FROM s
GROUP BY GROUPING SETS ((city, id_zone, day), (city, day), (city), ())"""

RECONCILE_SQL = "WITH RECURSIVE " + DRIVER_ZONE_SESSIONS_CTE + ", " + COMPACTED_SESSION_LOG_CTE + """
SELECT coalesce(s.driver, c.driver) AS driver, coalesce(s.session_created_at, c.session_created_at) AS session_created_at,
       coalesce(s.id_zone, c.id_zone) AS id_zone, s.count AS computed_count, c.count AS logged_count,
       CASE WHEN c.driver IS NULL THEN 'computed_only' WHEN s.driver IS NULL THEN 'log_only'
            ELSE 'count_differs' END AS status
FROM sessions s FULL OUTER JOIN compacted c
  ON s.driver = c.driver AND s.session_created_at = c.session_created_at AND s.id_zone IS NOT DISTINCT FROM c.id_zone
WHERE s.driver IS NULL OR c.driver IS NULL OR s.count <> c.count"""

APPEND_SESSIONS_CSV_SQL = "SELECT driver, session_created_at, id_zone, count FROM session_log"

SPEED_OUTLIERS_SQL = "WITH " + CLEAN + """
, pts AS (
  SELECT DISTINCT driver, ts, latitude, longitude FROM clean
  WHERE isfinite(latitude) AND isfinite(longitude) AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), seq AS (
  SELECT driver, ts, latitude, longitude, lag(ts) OVER w AS prev_ts, lag(latitude) OVER w AS plat,
         lag(longitude) OVER w AS plng
  FROM pts WINDOW w AS (PARTITION BY driver ORDER BY ts, latitude, longitude)
), legs AS (
  SELECT driver, ts, prev_ts, (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 AS dt_s,
         2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians(latitude - plat) / 2), 2)
           + cos(radians(plat)) * cos(radians(latitude)) * pow(sin(radians(longitude - plng) / 2), 2)))) AS d_m
  FROM seq WHERE prev_ts IS NOT NULL AND ts <> prev_ts
)
SELECT driver, ts, prev_ts, d_m AS distance_m, d_m / dt_s AS speed_mps FROM legs WHERE d_m / dt_s > 70"""


DRIVER_ID_CASE_CONFLICTS_SQL = """
SELECT lower(driver) AS driver_lower, list(DISTINCT driver ORDER BY driver) AS variants, count(*) AS pings
FROM pings WHERE driver IS NOT NULL GROUP BY lower(driver) HAVING count(DISTINCT driver) >= 2"""


# The flagship over CSV export lines: parsed records stand in for the ping table.
CSV_PINGS_CTE = EXPORT_LINES_CTE + """,
csv_pings AS (
  SELECT u[1] AS driver, try_strptime(u[2], '%Y-%m-%dT%H:%M:%S.%gZ')::TIMESTAMPTZ AS ts,
         CAST(u[3] AS DOUBLE) AS latitude, CAST(u[4] AS DOUBLE) AS longitude,
         CAST(NULL AS FLOAT) AS accuracy_m, CAST(NULL AS TIMESTAMPTZ) AS received_at,
         CAST(NULL AS VARCHAR) AS batch_file
  FROM checked WHERE status = 'kept'
)"""

MOST_ACTIVE_DRIVERS_CSV_SQL = (
    "WITH RECURSIVE " + CSV_PINGS_CTE + ","
    + DRIVER_ZONE_SESSIONS_CTE.replace("  FROM pings\n", "  FROM csv_pings\n")
    + """
SELECT driver, session_created_at, id_zone, count FROM sessions
QUALIFY rank() OVER (PARTITION BY id_zone ORDER BY count DESC, driver DESC) = 1"""
)


CO_LOCATED_DRIVER_PAIRS_SQL = ZONED + f"""
, occ AS (SELECT DISTINCT driver, id_zone, {_bucket('ts', 60_000_000)} AS minute FROM zoned)
SELECT a.driver AS driver_a, b.driver AS driver_b, count(*) AS shared_minutes
FROM occ a JOIN occ b ON a.id_zone = b.id_zone AND a.minute = b.minute AND a.driver < b.driver
GROUP BY a.driver, b.driver HAVING count(*) >= 5"""


def reference_checks() -> dict[str, tuple[Callable[[SparkSession, str], DataFrame], str]]:
    """Query name -> (Spark job, DuckDB reference SQL)."""
    from zonefleet.plans import export_jobs, history_jobs, ping_quality, session_jobs, zone_reports

    return {
        "co_located_driver_pairs": (zone_reports.co_located_driver_pairs_job, CO_LOCATED_DRIVER_PAIRS_SQL),
        "most_active_drivers_csv": (export_jobs.most_active_drivers_csv_job, MOST_ACTIVE_DRIVERS_CSV_SQL),
        "driver_id_case_conflicts": (ping_quality.driver_id_case_conflicts_job, DRIVER_ID_CASE_CONFLICTS_SQL),
        "session_duration_stats_per_zone": (session_jobs.session_duration_stats_per_zone_job,
                                            SESSION_DURATION_STATS_SQL),
        "zone_peak_hour": (zone_reports.zone_peak_hour_job, ZONE_PEAK_HOUR_SQL),
        "sessions_rollup_city_zone_day": (session_jobs.sessions_rollup_city_zone_day_job, SESSIONS_ROLLUP_SQL),
        "reconcile_sessions_with_log": (session_jobs.reconcile_sessions_with_log_job, RECONCILE_SQL),
        "append_sessions_csv": (session_jobs.append_sessions_csv_job, APPEND_SESSIONS_CSV_SQL),
        "speed_outliers": (ping_quality.speed_outliers_job, SPEED_OUTLIERS_SQL),
        "tumbling_window_counts": (zone_reports.tumbling_window_counts_job, TUMBLING_WINDOW_COUNTS_SQL),
        "zone_hourly_ping_counts": (zone_reports.zone_hourly_ping_counts_job, ZONE_HOURLY_PING_COUNTS_SQL),
        "zone_peak_concurrency": (zone_reports.zone_peak_concurrency_job, ZONE_PEAK_CONCURRENCY_SQL),
        "most_active_driver_by_total_pings": (zone_reports.most_active_driver_by_total_pings_job,
                                              MOST_ACTIVE_DRIVER_BY_TOTAL_PINGS_SQL),
        "zone_hour_pivot": (zone_reports.zone_hour_pivot_job, ZONE_HOUR_PIVOT_SQL),
        "driver_daily_activity": (zone_reports.driver_daily_activity_job, DRIVER_DAILY_ACTIVITY_SQL),
        "zone_entry_events": (zone_reports.zone_entry_events_job, ZONE_ENTRY_EVENTS_SQL),
        "zone_transitions_od": (zone_reports.zone_transitions_od_job, ZONE_TRANSITIONS_OD_SQL),
        "driver_home_zone": (zone_reports.driver_home_zone_job, DRIVER_HOME_ZONE_SQL),
        "driver_zone_dwell_time": (zone_reports.driver_zone_dwell_time_job, DRIVER_ZONE_DWELL_TIME_SQL),
        "points_in_polygon": (zone_reports.points_in_polygon_job, POINTS_IN_POLYGON_SQL),
        "boundary_pings": (zone_reports.boundary_pings_job, BOUNDARY_PINGS_SQL),
        "zone_volume_anomalies": (zone_reports.zone_volume_anomalies_job, ZONE_VOLUME_ANOMALIES_SQL),
        "invalid_coordinate_pings": (ping_quality.invalid_coordinate_pings_job, INVALID_COORDINATE_PINGS_SQL),
        "clock_skew_drivers": (ping_quality.clock_skew_drivers_job, CLOCK_SKEW_DRIVERS_SQL),
        "batch_file_audit": (ping_quality.batch_file_audit_job, BATCH_FILE_AUDIT_SQL),
        "dedupe_pings": (ping_quality.dedupe_pings_job, DEDUPE_PINGS_SQL),
        "convert_timestamps": (ping_quality.convert_timestamps_job, CONVERT_TIMESTAMPS_SQL),
        "heavy_hitter_drivers": (ping_quality.heavy_hitter_drivers_job, HEAVY_HITTER_DRIVERS_SQL),
        "order_events_by_key": (ping_quality.order_events_by_key_job, ORDER_EVENTS_BY_KEY_SQL),
        "sessions_by_inactivity_gap": (ping_quality.sessions_by_inactivity_gap_job, SESSIONS_BY_INACTIVITY_GAP_SQL),
        "idle_gaps": (ping_quality.idle_gaps_job, IDLE_GAPS_SQL),
        "driver_daily_distance": (ping_quality.driver_daily_distance_job, DRIVER_DAILY_DISTANCE_SQL),
        "sessions_by_driver": (session_jobs.sessions_by_driver_job, SESSIONS_BY_DRIVER_SQL),
        "session_dominant_zone": (session_jobs.session_dominant_zone_job, SESSION_DOMINANT_ZONE_SQL),
        "most_active_drivers_documented": (session_jobs.most_active_drivers_documented_job,
                                           MOST_ACTIVE_DRIVERS_DOCUMENTED_SQL),
        "zone_leaderboard_top3": (session_jobs.zone_leaderboard_top3_job, ZONE_LEADERBOARD_TOP3_SQL),
        "winner_changes_day_over_day": (session_jobs.winner_changes_day_over_day_job, WINNER_CHANGES_SQL),
        "ingest_ping_csv": (export_jobs.ingest_ping_csv_job, INGEST_PING_CSV_SQL),
        "unified_ping_history": (history_jobs.unified_ping_history_job, UNIFIED_PING_HISTORY_SQL),
        "csv_file_audit": (export_jobs.csv_file_audit_job, CSV_FILE_AUDIT_SQL),
        "assign_zones": (zone_reports.assign_zones_job, ASSIGN_ZONES_SQL),
        "map_to_zone": (zone_reports.map_to_zone_job, MAP_TO_ZONE_SQL),
        "sessions_by_driver_zone": (session_jobs.sessions_by_driver_zone_job, DRIVER_ZONE_SESSIONS_SQL),
        "most_active_drivers": (session_jobs.most_active_drivers_job, MOST_ACTIVE_DRIVERS_SQL),
        "top_sessions_per_zone": (session_jobs.top_sessions_per_zone_job, TOP_SESSIONS_PER_ZONE_SQL),
        "top_driver_per_zone": (session_jobs.top_driver_per_zone_job, TOP_DRIVER_PER_ZONE_SQL),
        "dedupe_session_log": (session_jobs.dedupe_session_log_job, DEDUPE_SESSION_LOG_SQL),
        "daily_zone_winners": (session_jobs.daily_zone_winners_job, DAILY_ZONE_WINNERS_SQL),
        "late_arrivals_report": (ping_quality.late_arrivals_report_job, LATE_ARRIVALS_SQL),
    }


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    return {name: sql for name, (_, sql) in reference_checks().items()}
