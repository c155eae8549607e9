"""Reference SQL for the context-state queries, written for DuckDB.

Changes are checked one by one against the write history (correlated
subqueries), the direct reading of the rules; the Spark queries reach the
same rows with aggregates and an ordered carry.
"""

from thermowatch.plans.detectors_sql import PARSED_NOTIFICATIONS_SQL

_QUOTE_NUMBERS = r"""regexp_replace(body,
  '([^\\])("value"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(\s*[,}\]])',
  '\1\2"\3"\4', 'g')"""

WRITES_CTE = (
    "WITH "
    + PARSED_NOTIFICATIONS_SQL
    + r""",
cr AS (
  SELECT seq, ts, service, service_path, """
    + _QUOTE_NUMBERS
    + r""" AS qbody, body,
         json_valid(body) AND json_type(body) = 'OBJECT'
           AND coalesce(json_type(body, '$.id') = 'VARCHAR', false)
           AND coalesce(json_type(body, '$.type') = 'VARCHAR', false) AS valid
  FROM entity_creates
),
vc AS (
  SELECT *, qbody ->> '$.id' AS entity_id, qbody ->> '$.type' AS entity_type FROM cr WHERE valid
),
holding AS (
  SELECT * FROM vc
  WHERE seq = (SELECT min(seq) FROM vc v2 WHERE v2.service = vc.service
               AND v2.service_path = vc.service_path AND v2.entity_id = vc.entity_id)
),
ckeys AS (SELECT *, unnest(json_keys(qbody)) AS k FROM holding),
created AS (
  SELECT service, service_path, entity_id, entity_type, k AS attr_name,
         json_extract(qbody, '$."' || k || '"') ->> '$.type' AS attr_type,
         json_extract_string(json_extract(qbody, '$."' || k || '"'), '$.value') AS attr_value,
         ts, seq
  FROM ckeys
  WHERE k NOT IN ('id', 'type') AND json_type(json_extract(qbody, '$."' || k || '"')) = 'OBJECT'
),
nkeys AS (SELECT *, unnest(json_keys(ent)) AS k FROM ent),
notified AS (
  SELECT seq, ts, service, service_path, pos, entity_id, ent ->> '$.type' AS entity_type,
         k AS attr_name,
         json_extract(ent, '$."' || k || '"') ->> '$.type' AS attr_type,
         json_extract_string(json_extract(ent, '$."' || k || '"'), '$.value') AS attr_value
  FROM nkeys
  WHERE k NOT IN ('id', 'type') AND json_type(json_extract(ent, '$."' || k || '"')) = 'OBJECT'
),
base AS (
  SELECT service, service_path, entity_id, attr_name, attr_type, attr_value, ts, seq,
         0 AS pos, 0 AS rnk, 'create' AS source FROM created
  UNION ALL
  SELECT service, service_path, entity_id, attr_name, attr_type, attr_value, ts, seq,
         pos, 1, 'notification' FROM notified
),
ch AS (
  SELECT DISTINCT seq, ts, service, service_path, entity_id, attr_name, attr_value
  FROM attr_changes
),
applied AS (
  SELECT ch.seq, ch.ts, ch.service, ch.service_path, ch.entity_id, ch.attr_name,
         (SELECT arg_max({'t': b.attr_type}, (b.ts, b.rnk, b.seq, b.pos)).t FROM base b
          WHERE b.service = ch.service AND b.service_path = ch.service_path
            AND b.entity_id = ch.entity_id AND b.attr_name = ch.attr_name
            AND b.ts <= ch.ts) AS attr_type,
         ch.attr_value
  FROM ch
  WHERE ch.attr_value IS NOT NULL AND EXISTS (
    SELECT 1 FROM base b WHERE b.service = ch.service AND b.service_path = ch.service_path
      AND b.entity_id = ch.entity_id AND b.attr_name = ch.attr_name AND b.ts <= ch.ts)
),
allw AS (
  SELECT * FROM base
  UNION ALL
  SELECT service, service_path, entity_id, attr_name, attr_type, attr_value, ts, seq,
         0, 2, 'change' FROM applied
)
"""
)


def _state_of(source: str) -> str:
    return rf"""
SELECT service, service_path, entity_id, attr_name, attr_type, attr_value, ts, seq, source
FROM (
  SELECT *, row_number() OVER (PARTITION BY service, service_path, entity_id, attr_name
                               ORDER BY ts DESC, rnk DESC, seq DESC, pos DESC) AS rn
  FROM {source}
) WHERE rn = 1
"""


CREATED_ENTITIES_SQL = WRITES_CTE + "SELECT * FROM created"

CREATE_CONFLICTS_SQL = (
    WRITES_CTE
    + r"""
SELECT seq, ts, service, service_path, CAST(NULL AS VARCHAR) AS entity_id, 'invalid' AS reason
FROM cr WHERE NOT valid
UNION ALL
SELECT seq, ts, service, service_path, entity_id, 'exists' FROM vc
WHERE seq NOT IN (SELECT seq FROM holding)
"""
)

ATTRIBUTE_CHANGES_APPLIED_SQL = WRITES_CTE + "SELECT * FROM applied"

CHANGE_REJECTS_SQL = (
    WRITES_CTE
    + r"""
SELECT seq, ts, service, service_path, entity_id, attr_name,
  CASE WHEN attr_value IS NULL THEN 'null_value'
       WHEN NOT EXISTS (SELECT 1 FROM base b WHERE b.service = ch.service
              AND b.service_path = ch.service_path AND b.entity_id = ch.entity_id
              AND b.ts <= ch.ts) THEN 'unknown_entity'
       ELSE 'unknown_attribute' END AS reason
FROM ch WHERE seq NOT IN (SELECT seq FROM applied)
"""
)

CURRENT_CONTEXT_SQL = WRITES_CTE + _state_of("allw")

CONTEXT_AS_OF_SQL = WRITES_CTE + _state_of(
    "(SELECT * FROM allw WHERE ts <= TIMESTAMPTZ '2026-03-03 00:00:00+00')"
)

ENTITY_LOOKUP_SQL = (
    WRITES_CTE
    + r""",
cur AS ("""
    + _state_of("allw")
    + r""")
SELECT service, service_path, entity_id, map(list(attr_name), list(attr_value)) AS "values"
FROM cur
WHERE entity_id IN ('R0000000', 'R0000001', 'r0000001', 'R9999999')
GROUP BY service, service_path, entity_id
"""
)

UNREGISTERED_REPORTERS_SQL = (
    WRITES_CTE
    + r"""
SELECT service, service_path, entity_id, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) AS n_heartbeats
FROM ent e
WHERE NOT EXISTS (SELECT 1 FROM created c WHERE c.service = e.service
                  AND c.service_path = e.service_path AND c.entity_id = e.entity_id)
GROUP BY service, service_path, entity_id
"""
)

ENTITY_LISTING_SQL = (
    WRITES_CTE
    + r""",
cur AS ("""
    + _state_of("allw")
    + r"""),
ev AS (
  SELECT service, service_path, entity_id, entity_type, ts, 0 AS rnk, seq, 0 AS pos FROM holding
  UNION ALL
  SELECT service, service_path, entity_id, ent ->> '$.type', ts, 1, seq, pos FROM ent
),
types AS (
  SELECT service, service_path, entity_id,
         arg_max({'t': entity_type}, (ts, rnk, seq, pos)).t AS entity_type
  FROM ev GROUP BY ALL
)
SELECT c.service, c.service_path, c.entity_id, t.entity_type,
       map(list(attr_name ORDER BY attr_name),
           list({'type': attr_type, 'value': attr_value} ORDER BY attr_name)) AS attrs,
       max(c.ts) AS updated_at
FROM cur c LEFT JOIN types t USING (service, service_path, entity_id)
GROUP BY c.service, c.service_path, c.entity_id, t.entity_type
"""
)
