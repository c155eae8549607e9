"""Reference SQL for the measure and registry queries, written for DuckDB."""

from thermowatch.plans.detectors_sql import EXTRACT_READINGS_SQL

# Distinct requests with URL parts and the trimmed payload split into fields.
REQUESTS_CTE = r"""
WITH m AS (SELECT DISTINCT seq, ts, service, service_path, url, payload FROM measure_log),
u AS (
  SELECT *,
    regexp_extract(url, '^[a-z]+://[^/?#]*([^?#]*)', 1) AS resource,
    CASE WHEN regexp_matches(url, '[?&]k=') THEN regexp_extract(url, '[?&]k=([^&#]*)', 1) END AS apikey,
    CASE WHEN regexp_matches(url, '[?&]i=') THEN regexp_extract(url, '[?&]i=([^&#]*)', 1) END AS device_id,
    regexp_replace(payload, '^\s+|\s+$', '', 'g') AS trimmed
  FROM m
),
f AS (SELECT *, string_split(trimmed, '|') AS fields FROM u),
r AS (
  SELECT *,
    CASE WHEN apikey IS NULL OR device_id IS NULL THEN 'missing_key'
         WHEN trimmed = '' THEN 'empty_payload'
         WHEN len(fields) % 2 = 1 THEN 'odd_fields'
         WHEN len(list_filter(range(len(fields) // 2), lambda i: fields[2 * i + 1] = '')) > 0
           THEN 'empty_object_id'
    END AS reason
  FROM f
),
pairs AS (
  SELECT seq, ts, service, service_path, resource, apikey, device_id,
         CAST(i AS INTEGER) AS pos, fields[2 * i + 1] AS object_id, fields[2 * i + 2] AS raw_value
  FROM (SELECT *, unnest(range(len(fields) // 2)) AS i FROM r WHERE reason IS NULL)
),
accepted AS (
  SELECT p.* FROM pairs p
  WHERE EXISTS (SELECT 1 FROM service_groups g
                WHERE g.apikey = p.apikey AND g.resource = p.resource
                  AND g.service = p.service AND g.service_path = p.service_path)
),
holding AS (
  SELECT * FROM device_registrations d
  WHERE reg_seq = (SELECT min(reg_seq) FROM device_registrations e
                   WHERE e.service = d.service AND e.service_path = d.service_path
                     AND e.device_id = d.device_id)
),
aliases AS (
  SELECT service, service_path, device_id, a.object_id, a.name AS attr_name, a.type AS attr_type,
         row_number() OVER (PARTITION BY service, service_path, device_id, a.object_id ORDER BY k) AS rn
  FROM (SELECT service, service_path, device_id, unnest(attributes) AS a,
               unnest(range(len(attributes))) AS k FROM holding)
),
first_aliases AS (SELECT * EXCLUDE (rn) FROM aliases WHERE rn = 1 AND object_id IS NOT NULL)
"""

DECODE_MEASURES_SQL = REQUESTS_CTE + "SELECT * FROM pairs"

MEASURE_DECODE_REJECTS_SQL = (
    REQUESTS_CTE
    + "SELECT seq, ts, service, service_path, payload, reason FROM r WHERE reason IS NOT NULL"
)

ACCEPTED_MEASURES_SQL = REQUESTS_CTE + "SELECT * FROM accepted"

UNKNOWN_KEY_MEASURES_SQL = (
    REQUESTS_CTE
    + r"""
SELECT DISTINCT seq, ts, service, service_path, resource, apikey, device_id FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM accepted a WHERE a.seq = p.seq)
"""
)

RESOLVED_MEASURE_UPDATES_SQL = (
    REQUESTS_CTE
    + r"""
SELECT a.seq, a.pos, a.ts, a.service, a.service_path, a.device_id, h.entity_id, h.entity_type,
       fa.attr_name, fa.attr_type, regexp_replace(a.raw_value, '^\s+|\s+$', '', 'g') AS attr_value
FROM accepted a
JOIN holding h USING (service, service_path, device_id)
JOIN first_aliases fa ON fa.service = a.service AND fa.service_path = a.service_path
  AND fa.device_id = a.device_id AND fa.object_id = a.object_id
"""
)

UNRESOLVED_MEASURES_SQL = (
    REQUESTS_CTE
    + r"""
SELECT a.seq, a.pos, a.ts, a.service, a.service_path, a.device_id, a.object_id,
       CASE WHEN h.device_id IS NULL THEN 'unknown_device' ELSE 'unknown_object' END AS reason
FROM accepted a
LEFT JOIN holding h USING (service, service_path, device_id)
LEFT JOIN first_aliases fa ON fa.service = a.service AND fa.service_path = a.service_path
  AND fa.device_id = a.device_id AND fa.object_id = a.object_id
WHERE fa.object_id IS NULL
"""
)

STATIC_ATTRIBUTE_UPDATES_SQL = (
    REQUESTS_CTE
    + r""",
resolved AS (
  SELECT DISTINCT a.seq, a.ts, a.service, a.service_path, a.device_id
  FROM accepted a
  JOIN first_aliases fa ON fa.service = a.service AND fa.service_path = a.service_path
    AND fa.device_id = a.device_id AND fa.object_id = a.object_id
),
statics AS (
  SELECT service, service_path, device_id, entity_id, entity_type, s.name AS attr_name,
         s.type AS attr_type, s.value AS attr_value,
         row_number() OVER (PARTITION BY service, service_path, device_id, s.name ORDER BY k) AS rn
  FROM (SELECT *, unnest(static_attributes) AS s, unnest(range(len(static_attributes))) AS k
        FROM holding WHERE static_attributes IS NOT NULL AND len(static_attributes) > 0)
)
SELECT r.seq, r.ts, r.service, r.service_path, r.device_id, s.entity_id, s.entity_type,
       s.attr_name, s.attr_type, s.attr_value
FROM resolved r JOIN statics s USING (service, service_path, device_id)
WHERE s.rn = 1 AND s.attr_name IS NOT NULL
"""
)

LOAD_DEVICE_REGISTRY_SQL = (
    REQUESTS_CTE
    + r"""
SELECT service, service_path, device_id, reg_seq, entity_id, entity_type, timezone,
       CAST(coalesce(len(attributes), 0) AS INTEGER) AS n_attributes,
       CAST(coalesce(len(static_attributes), 0) AS INTEGER) AS n_static
FROM holding
"""
)

DEVICE_ATTRIBUTE_MAP_SQL = REQUESTS_CTE + "SELECT * FROM first_aliases"

MEASURE_UPDATES_SQL = (
    "WITH ru AS ("
    + RESOLVED_MEASURE_UPDATES_SQL
    + "), su AS ("
    + STATIC_ATTRIBUTE_UPDATES_SQL
    + r""")
SELECT seq, pos, ts, service, service_path, device_id, entity_id, entity_type, attr_name,
       attr_type, attr_value FROM ru
UNION ALL
SELECT seq, CAST(NULL AS INTEGER), ts, service, service_path, device_id, entity_id, entity_type,
       attr_name, attr_type, attr_value FROM su
"""
)

MEASURE_ALERT_JOB_SQL = (
    "WITH ru AS ("
    + RESOLVED_MEASURE_UPDATES_SQL
    + r"""),
r AS (
  SELECT service, service_path, entity_id, ts, seq, pos, attr_value AS raw_value,
         TRY_CAST(attr_value AS FLOAT) AS value
  FROM ru WHERE attr_name = 'temperature'
),
ok AS (SELECT * FROM r WHERE value IS NOT NULL AND isfinite(value)),
b AS (
  SELECT *, CASE WHEN value >= CAST(60 AS FLOAT) THEN 'hot'
                 WHEN value <= CAST(15 AS FLOAT) THEN 'cold' ELSE 'normal' END AS band
  FROM ok
),
p AS (
  SELECT *, coalesce(lag(band) OVER (PARTITION BY service, service_path, entity_id
                                     ORDER BY ts, seq, pos), 'normal') AS prev
  FROM b
),
k AS (
  SELECT *, CASE WHEN band = 'hot' THEN 'fire' WHEN band = 'cold' THEN 'cold'
                 WHEN prev = 'hot' THEN 'fire_cleared' ELSE 'cold_cleared' END AS kind
  FROM p WHERE band <> prev
)
SELECT service, service_path, entity_id, ts, seq, kind, raw_value,
       entity_id || ': ' || CASE kind
         WHEN 'fire' THEN 'Room on fire! Temperature: ' || raw_value || '°C'
         WHEN 'cold' THEN 'Room is too cold! Temperature: ' || raw_value || '°C'
         WHEN 'fire_cleared' THEN 'Room no longer on fire! Temperature: ' || raw_value || '°C'
         ELSE 'Room is no longer too cold! Temperature: ' || raw_value || '°C' END AS message
FROM k
"""
)

MEASURE_DELIVERY_CHECK_SQL = (
    "WITH ru AS ("
    + RESOLVED_MEASURE_UPDATES_SQL
    + "), notified AS ("
    + EXTRACT_READINGS_SQL
    + r"""),
m AS (
  SELECT *, TRY_CAST(attr_value AS FLOAT) AS value FROM ru WHERE attr_name = 'temperature'
),
measured AS (
  SELECT *, EXISTS (
    SELECT 1 FROM notified n
    WHERE n.service = m.service AND n.service_path = m.service_path AND n.entity_id = m.entity_id
      AND n.value = m.value AND n.ts >= m.ts AND n.ts <= m.ts + INTERVAL 60 SECONDS
  ) AS confirmed
  FROM m WHERE value IS NOT NULL AND isfinite(value)
),
both_kinds AS (
  SELECT service, service_path, entity_id, ts, 1 AS m, 0 AS n, confirmed::INT AS c FROM measured
  UNION ALL
  SELECT service, service_path, entity_id, ts, 0, 1, 0 FROM notified
)
SELECT service, service_path, entity_id, date_trunc('hour', ts) AS hour, sum(m)::BIGINT AS n_measured,
       sum(n)::BIGINT AS n_notified, sum(c)::BIGINT AS n_confirmed
FROM both_kinds GROUP BY ALL
"""
)
