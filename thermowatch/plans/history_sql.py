"""Reference SQL for the history summaries, written for DuckDB."""

from thermowatch.plans.context_sql import WRITES_CTE

HISTORY_AGGREGATES_SQL = (
    WRITES_CTE
    + r""",
trimmed AS (
  SELECT service, service_path, entity_id, entity_type, attr_name, ts,
         regexp_replace(attr_value, '^\s+|\s+$', '', 'g') AS t
  FROM notified
),
nums AS (
  SELECT service, service_path, entity_id, entity_type, attr_name, ts,
         TRY_CAST(t AS DOUBLE) AS x
  FROM trimmed
  WHERE regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
),
good AS (SELECT * FROM nums WHERE x IS NOT NULL AND isfinite(x)),
tagged AS (
  SELECT *, 'minute' AS resolution, date_trunc('minute', ts) AS bucket_start FROM good
  UNION ALL
  SELECT *, 'hour', date_trunc('hour', ts) FROM good
  UNION ALL
  SELECT *, 'day', date_trunc('day', ts) FROM good
)
SELECT service, service_path, entity_id, entity_type, attr_name, resolution, bucket_start,
       count(*) AS samples, sum(x) AS sum, sum(x * x) AS sum2, min(x) AS min, max(x) AS max
FROM tagged
GROUP BY service, service_path, entity_id, entity_type, attr_name, resolution, bucket_start
"""
)
