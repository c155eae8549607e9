"""Reference SQL for the detector queries, written for DuckDB.

Each constant computes the same rows as the query of the same name in
``detectors`` through a different route (plain window functions over whole
keys, DuckDB's JSON functions), over views named after the landed tables.
The test suite runs both and compares them.
"""

# Distinct notifications with bare numeric "value" members quoted, so the
# JSON functions return their written text; only bodies that are a JSON
# object with a data array.
PARSED_NOTIFICATIONS_SQL = r"""
n AS (
  SELECT DISTINCT seq, ts, service, service_path, body FROM notifications
),
q AS (
  SELECT seq, ts, service, service_path,
         regexp_replace(body,
           '([^\\])("value"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(\s*[,}\]])',
           '\1\2"\3"\4', 'g') AS body
  FROM n
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.data') = 'ARRAY'
),
l AS (
  SELECT seq, ts, service, service_path, json_extract(body, '$.data[*]') AS ents FROM q
),
e AS (
  SELECT seq, ts, service, service_path, ents, unnest(range(len(ents))) AS pos FROM l
),
ent AS (
  SELECT seq, ts, service, service_path, CAST(pos AS INTEGER) AS pos,
         ents[pos + 1] AS ent, ents[pos + 1] ->> '$.id' AS entity_id
  FROM e
)
"""

READINGS_SQL = (
    "WITH "
    + PARSED_NOTIFICATIONS_SQL
    + r""",
t AS (
  SELECT service, service_path, entity_id, ts, seq, pos,
         CASE WHEN json_type(ent, '$.temperature') = 'OBJECT'
              THEN json_extract_string(ent, '$.temperature.value') END AS raw_text
  FROM ent
),
c AS (
  SELECT *, regexp_replace(raw_text, '^\s+|\s+$', '', 'g') AS raw_value,
         TRY_CAST(regexp_replace(raw_text, '^\s+|\s+$', '', 'g') AS FLOAT) AS value
  FROM t
),
readings AS (
  SELECT service, service_path, entity_id, ts, seq, pos, raw_value, value
  FROM c WHERE value IS NOT NULL AND isfinite(value)
)
"""
)

EXTRACT_READINGS_SQL = READINGS_SQL + "SELECT * FROM readings"

THRESHOLD_ALERTS_SQL = (
    READINGS_SQL
    + r""",
b AS (
  SELECT *, CASE WHEN value >= CAST(60 AS FLOAT) THEN 'hot'
                 WHEN value <= CAST(15 AS FLOAT) THEN 'cold'
                 ELSE 'normal' END AS band
  FROM readings
),
p AS (
  SELECT *, coalesce(lag(band) OVER (PARTITION BY service, service_path, entity_id
                                     ORDER BY ts, seq, pos), 'normal') AS prev
  FROM b
)
SELECT service, service_path, entity_id, ts, seq, 'threshold' AS detector,
       CASE WHEN band = 'hot' THEN 'fire'
            WHEN band = 'cold' THEN 'cold'
            WHEN prev = 'hot' THEN 'fire_cleared'
            ELSE 'cold_cleared' END AS kind,
       raw_value
FROM p WHERE band <> prev
"""
)

# Windows of 20 s every 10 s: a reading at second s lies in the windows
# starting at floor(s / 10) * 10 and 10 s before that.
WINDOW_DELTAS_CTE = (
    READINGS_SQL
    + r""",
ww AS (
  SELECT r.*, to_timestamp(
           (floor(epoch_us(ts) / 10000000) * 10 - k * 10)) AS window_start
  FROM readings r, (SELECT unnest([0, 1]) AS k) ks
),
window_deltas AS (
  SELECT service, service_path, entity_id, window_start,
         window_start + INTERVAL 20 SECOND AS window_end,
         arg_min(value, (ts, seq, pos)) AS first_value,
         arg_max(value, (ts, seq, pos)) AS last_value,
         count(*) AS n_readings,
         CAST(arg_max(value, (ts, seq, pos)) - arg_min(value, (ts, seq, pos)) AS FLOAT) AS delta
  FROM ww
  GROUP BY service, service_path, entity_id, window_start
)
"""
)

WINDOW_DELTAS_SQL = WINDOW_DELTAS_CTE + "SELECT * FROM window_deltas"

RISE_ALERTS_SQL = (
    WINDOW_DELTAS_CTE
    + r""",
lr AS (
  SELECT *, delta >= CAST(3 AS FLOAT) AS rising,
         coalesce(lag(delta >= CAST(3 AS FLOAT)) OVER (
           PARTITION BY service, service_path, entity_id ORDER BY window_start), false) AS was
  FROM window_deltas
)
SELECT service, service_path, entity_id, window_end AS ts, 'rise' AS detector,
       CASE WHEN rising THEN 'rising' ELSE 'rising_cleared' END AS kind
FROM lr WHERE rising <> was
"""
)

HEARTBEATS_SQL = (
    "WITH "
    + PARSED_NOTIFICATIONS_SQL
    + r""",
heartbeats AS (
  SELECT service, service_path, entity_id, ts, seq, pos,
         CAST(floor(epoch_us(ts) / 1000000) AS BIGINT) AS sec
  FROM ent
)
"""
)

# The arrival clock with DuckDB's ASOF join: the first heartbeat of the
# tenant at or after second sec(h) + 11.
TIMEOUT_ALERTS_SQL = (
    HEARTBEATS_SQL
    + r""",
nx AS (
  SELECT *, lead(ts) OVER w AS n_ts, lead(seq) OVER w AS n_seq, lead(pos) OVER w AS n_pos
  FROM heartbeats
  WINDOW w AS (PARTITION BY service, service_path, entity_id ORDER BY ts, seq, pos)
),
firsts AS (
  SELECT service, service_path, sec, arg_min(ts, (ts, seq, pos)) AS a_ts,
         arg_min(seq, (ts, seq, pos)) AS a_seq, arg_min(pos, (ts, seq, pos)) AS a_pos
  FROM heartbeats GROUP BY service, service_path, sec
),
tg AS (SELECT *, sec + 11 AS target FROM nx),
ep AS (
  SELECT tg.*, f.a_ts, f.a_seq, f.a_pos
  FROM tg ASOF JOIN firsts f
    ON tg.service = f.service AND tg.service_path = f.service_path AND f.sec >= tg.target
),
fired AS (
  SELECT * FROM ep
  WHERE n_ts IS NULL OR (a_ts, a_seq, a_pos) < (n_ts, n_seq, n_pos)
)
SELECT service, service_path, entity_id, a_ts AS ts, a_seq AS seq,
       'timeout' AS detector, 'timeout' AS kind FROM fired
UNION ALL
SELECT service, service_path, entity_id, n_ts, n_seq, 'timeout', 'recovered'
FROM fired WHERE n_ts IS NOT NULL
"""
)

TIMEOUT_ALERTS_DEADLINE_SQL = (
    HEARTBEATS_SQL
    + r""",
nx AS (
  SELECT *, lead(ts) OVER w AS n_ts, lead(seq) OVER w AS n_seq, lead(sec) OVER w AS n_sec
  FROM heartbeats
  WINDOW w AS (PARTITION BY service, service_path, entity_id ORDER BY ts, seq, pos)
),
fired AS (
  SELECT *, sec + 11 AS d FROM nx
  WHERE (n_sec IS NOT NULL AND n_sec >= sec + 11)
     OR (n_sec IS NULL AND sec + 11 <= (SELECT max(sec) FROM heartbeats))
)
SELECT service, service_path, entity_id, to_timestamp(d) AS ts, CAST(NULL AS BIGINT) AS seq,
       'timeout' AS kind FROM fired
UNION ALL
SELECT service, service_path, entity_id, n_ts, n_seq, 'recovered' FROM fired WHERE n_ts IS NOT NULL
"""
)

TIMEOUT_DIGEST_SQL = (
    "WITH ta AS ("
    + TIMEOUT_ALERTS_SQL
    + r"""),
ln AS (
  SELECT service, service_path, ts, seq, entity_id,
         entity_id || ': ' || CASE WHEN kind = 'timeout'
           THEN 'timeout! please check if the sensor is still working!'
           ELSE 'Sensor is working again!' END AS line
  FROM ta
)
SELECT service, service_path, ts, seq,
       string_agg(line, chr(10) ORDER BY entity_id COLLATE "C", line COLLATE "C") AS message,
       CAST(count(*) AS INTEGER) AS n_lines
FROM ln GROUP BY service, service_path, ts, seq
"""
)

SENSOR_LAST_SEEN_SQL = (
    HEARTBEATS_SQL
    + r"""
SELECT service, service_path, entity_id, max(sec) AS last_sec, max(ts) AS last_ts,
       count(*) AS n_heartbeats
FROM heartbeats GROUP BY service, service_path, entity_id
"""
)

HEARTBEATS_QUERY_SQL = HEARTBEATS_SQL + "SELECT * FROM heartbeats"

READING_REJECTS_SQL = (
    READINGS_SQL
    + r"""
SELECT service, service_path, entity_id, ts, seq, pos, raw_text AS raw_value,
       CASE WHEN raw_text IS NULL THEN 'missing'
            WHEN value IS NULL THEN 'not_numeric'
            ELSE 'not_finite' END AS reason
FROM c WHERE value IS NULL OR NOT isfinite(value)
"""
)

TENANT_READINGS_SQL = (
    READINGS_SQL
    + "SELECT * FROM readings WHERE service = 'campus_east' AND service_path = '/rooms'"
)

SENSOR_DOWNTIME_SQL = TIMEOUT_ALERTS_SQL.split("SELECT service, service_path, entity_id, a_ts AS ts")[0] + r"""
SELECT service, service_path, entity_id, ts AS last_ts, a_ts AS noticed_at, n_ts AS recovered_at,
       CAST(floor(epoch_us(n_ts) / 1000000) AS BIGINT) - sec AS silent_seconds
FROM fired
"""

LATE_NOTIFICATIONS_SQL = r"""
WITH n AS (SELECT DISTINCT seq, ts, service, service_path FROM notifications),
m AS (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM n
)
SELECT seq, ts, service, service_path, mark,
       (epoch_us(mark) - epoch_us(ts)) / 1000000.0 AS lag_seconds
FROM m WHERE ts < mark - INTERVAL 30 MINUTE
"""

DUPLICATE_DELIVERIES_SQL = r"""
SELECT seq, count(*) AS copies, count(DISTINCT (ts, service, service_path, body)) = 1 AS identical
FROM notifications GROUP BY seq HAVING count(*) > 1
"""

INGEST_QUALITY_HOURLY_SQL = (
    READINGS_SQL
    + r""",
dn AS (SELECT DISTINCT seq, ts, service, service_path, body FROM notifications),
per_n AS (
  SELECT dn.seq, dn.ts, dn.service, dn.service_path,
         q.seq IS NULL AS bad,
         coalesce((SELECT count(*) FROM ent WHERE ent.seq = dn.seq), 0) AS n_entities,
         coalesce((SELECT count(*) FROM readings r WHERE r.seq = dn.seq), 0) AS n_readings
  FROM dn LEFT JOIN q ON q.seq = dn.seq
)
SELECT service, service_path, time_bucket(INTERVAL 1 HOUR, ts) AS hour,
       count(*) AS n_notifications, sum(CASE WHEN bad THEN 1 ELSE 0 END) AS n_bad_bodies,
       sum(n_entities) AS n_entities, sum(n_readings) AS n_readings,
       sum(n_entities - n_readings) AS n_rejected
FROM per_n GROUP BY service, service_path, hour
"""
)

ALERT_COUNTS_DAILY_SQL = (
    "WITH th AS ("
    + THRESHOLD_ALERTS_SQL
    + "), ri AS ("
    + RISE_ALERTS_SQL
    + "), ta AS ("
    + TIMEOUT_ALERTS_SQL
    + r"""),
al AS (
  SELECT service, service_path, entity_id, ts, detector, kind FROM th
  UNION ALL SELECT service, service_path, entity_id, ts, detector, kind FROM ri
  UNION ALL SELECT service, service_path, entity_id, ts, detector, kind FROM ta
)
SELECT service, service_path, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, detector, kind,
       count(*) AS n_alerts, count(DISTINCT entity_id) AS n_entities
FROM al GROUP BY ALL
"""
)

SENSOR_FLAPPING_SQL = (
    "WITH alerts AS ("
    + THRESHOLD_ALERTS_SQL
    + r""")
SELECT service, service_path, entity_id, date_trunc('hour', ts) AS hour_start,
       count(*) AS band_changes, min(ts) AS first_change, max(ts) AS last_change,
       list_sort(list_distinct(list(kind))) AS kinds
FROM alerts
GROUP BY service, service_path, entity_id, date_trunc('hour', ts)
HAVING count(*) >= 4
"""
)

ALERT_EPISODES_SQL = (
    READINGS_SQL
    + r""",
b AS (
  SELECT *, CASE WHEN value >= CAST(60 AS FLOAT) THEN 'hot'
                 WHEN value <= CAST(15 AS FLOAT) THEN 'cold'
                 ELSE 'normal' END AS band
  FROM readings
),
p AS (
  SELECT *, coalesce(lag(band) OVER (PARTITION BY service, service_path, entity_id
                                     ORDER BY ts, seq, pos), 'normal') AS prev
  FROM b
),
r AS (
  SELECT *, sum(CASE WHEN band <> prev THEN 1 ELSE 0 END)
              OVER (PARTITION BY service, service_path, entity_id ORDER BY ts, seq, pos
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no
  FROM p
),
starts AS (
  SELECT service, service_path, entity_id, run_no, ts AS started_at, seq AS start_seq,
         pos AS start_pos, band
  FROM r WHERE band <> prev
),
stats AS (
  SELECT service, service_path, entity_id, run_no, count(*) AS readings,
         max(value) AS max_value, min(value) AS min_value, max(ts) AS last_reading_at
  FROM r WHERE run_no > 0
  GROUP BY service, service_path, entity_id, run_no
),
runs AS (
  SELECT s.*, t.readings, t.max_value, t.min_value, t.last_reading_at,
         lead(s.started_at) OVER w AS cleared_at, lead(s.band) OVER w AS next_band
  FROM starts s JOIN stats t USING (service, service_path, entity_id, run_no)
  WINDOW w AS (PARTITION BY s.service, s.service_path, s.entity_id
               ORDER BY s.started_at, s.start_seq, s.start_pos)
)
SELECT service, service_path, entity_id,
       CASE WHEN band = 'hot' THEN 'fire' ELSE 'cold' END AS kind,
       started_at, start_seq, cleared_at,
       CASE WHEN next_band IS NULL THEN NULL
            WHEN next_band = 'hot' THEN 'fire'
            WHEN next_band = 'cold' THEN 'cold'
            WHEN band = 'hot' THEN 'fire_cleared'
            ELSE 'cold_cleared' END AS ended_by,
       readings,
       CASE WHEN band = 'hot' THEN max_value ELSE min_value END AS peak_value,
       last_reading_at,
       (epoch_us(cleared_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM runs
WHERE band IN ('hot', 'cold')
"""
)

OPEN_ALERT_STATE_SQL = (
    "WITH hb AS ("
    + HEARTBEATS_QUERY_SQL
    + "),\nrd AS ("
    + EXTRACT_READINGS_SQL
    + "),\nwd AS ("
    + WINDOW_DELTAS_SQL
    + "),\nta AS ("
    + TIMEOUT_ALERTS_SQL
    + r"""),
keys AS (SELECT DISTINCT service, service_path, entity_id FROM hb),
lb AS (
  SELECT service, service_path, entity_id,
         CASE WHEN value >= CAST(60 AS FLOAT) THEN 'hot'
              WHEN value <= CAST(15 AS FLOAT) THEN 'cold'
              ELSE 'normal' END AS band
  FROM (SELECT *, row_number() OVER (PARTITION BY service, service_path, entity_id
                                     ORDER BY ts DESC, seq DESC, pos DESC) AS rn FROM rd)
  WHERE rn = 1
),
lw AS (
  SELECT service, service_path, entity_id, delta >= CAST(3 AS FLOAT) AS rising
  FROM (SELECT *, row_number() OVER (PARTITION BY service, service_path, entity_id
                                     ORDER BY window_start DESC) AS rn FROM wd)
  WHERE rn = 1
),
lt AS (
  SELECT service, service_path, entity_id, kind = 'timeout' AS silent
  FROM (SELECT *, row_number() OVER (PARTITION BY service, service_path, entity_id
                                     ORDER BY ts DESC, seq DESC, kind) AS rn FROM ta)
  WHERE rn = 1
)
SELECT k.service, k.service_path, k.entity_id,
       coalesce(lb.band, 'normal') AS band,
       coalesce(lw.rising, false) AS rising,
       coalesce(lt.silent, false) AS silent
FROM keys k
LEFT JOIN lb ON lb.service = k.service AND lb.service_path = k.service_path
            AND lb.entity_id = k.entity_id
LEFT JOIN lw ON lw.service = k.service AND lw.service_path = k.service_path
            AND lw.entity_id = k.entity_id
LEFT JOIN lt ON lt.service = k.service AND lt.service_path = k.service_path
            AND lt.entity_id = k.entity_id
"""
)
