"""Reference SQL for the fire jobs, written for DuckDB."""

from thermowatch.plans.detectors_sql import EXTRACT_READINGS_SQL, RISE_ALERTS_SQL, THRESHOLD_ALERTS_SQL

FIRE_INCIDENTS_SQL = (
    "WITH th AS ("
    + THRESHOLD_ALERTS_SQL
    + "), ri AS ("
    + RISE_ALERTS_SQL
    + "), r AS ("
    + EXTRACT_READINGS_SQL
    + r"""),
spans AS (
  SELECT service, service_path, entity_id, kind, ts AS s,
         lead(ts) OVER (PARTITION BY service, service_path, entity_id ORDER BY ts, seq) AS e FROM th
  UNION ALL
  SELECT service, service_path, entity_id, kind, ts,
         lead(ts) OVER (PARTITION BY service, service_path, entity_id ORDER BY ts) FROM ri
),
last_reading AS (SELECT service, service_path, entity_id, max(ts) AS last_ts FROM r GROUP BY ALL),
fires AS (
  SELECT service, service_path, entity_id, s, coalesce(e, greatest(last_ts, s)) AS e
  FROM spans LEFT JOIN last_reading USING (service, service_path, entity_id)
  WHERE kind IN ('fire', 'rising')
),
opened AS (
  SELECT *, coalesce(s > max(e) OVER (PARTITION BY service, service_path ORDER BY s, e, entity_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
  FROM fires
),
numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY service, service_path ORDER BY s, e, entity_id, opens DESC
                                  ROWS UNBOUNDED PRECEDING) AS k
  FROM opened
),
incidents AS (
  SELECT service, service_path, k, min(s) AS started_at, max(e) AS ended_at, count(*) AS n_fires,
         count(DISTINCT entity_id) AS n_entities, arg_min(entity_id, (s, entity_id)) AS first_entity_id
  FROM numbered GROUP BY ALL
)
SELECT i.service, i.service_path, started_at, ended_at, first_entity_id, n_fires, n_entities,
       (SELECT max(value) FROM r
        WHERE r.service = i.service AND r.service_path = i.service_path
          AND r.ts BETWEEN started_at AND ended_at
          AND r.entity_id IN (SELECT entity_id FROM numbered n WHERE n.service = i.service
                              AND n.service_path = i.service_path AND n.k = i.k)) AS peak
FROM incidents i
"""
)
