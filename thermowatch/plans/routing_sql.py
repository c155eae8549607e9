"""Reference SQL for subscription and routing queries, written for DuckDB."""

from thermowatch.plans.context_sql import WRITES_CTE

SUBSCRIPTIONS_CTE = r"""
subs AS (
  SELECT sub_id, service, service_path, body ->> '$.description' AS description,
         json_extract_string(body, '$.subject.entities[*].idPattern') AS id_patterns,
         CASE WHEN len(coalesce(a, b)) > 0 THEN coalesce(a, b) END AS attrs,
         body ->> '$.notification.http.url' AS url,
         coalesce(body ->> '$.notification.attrsFormat', 'normalized') AS attrs_format
  FROM (SELECT *, CAST(json_extract(body, '$.notification.attrs') AS VARCHAR[]) AS a,
               CAST(json_extract(body, '$.notification.attr') AS VARCHAR[]) AS b
        FROM subscription_docs)
)
"""

LOAD_SUBSCRIPTIONS_SQL = "WITH " + SUBSCRIPTIONS_CTE + "SELECT * FROM subs"

ROUTED_CTE = (
    WRITES_CTE
    + ","
    + SUBSCRIPTIONS_CTE
    + r""",
routed AS (
  SELECT e.seq, e.pos, e.ts, e.service, e.service_path, e.entity_id, s.sub_id, s.url, s.attrs
  FROM ent e JOIN subs s ON e.service = s.service AND e.service_path = s.service_path
  WHERE len(list_filter(s.id_patterns, lambda p: regexp_matches(e.entity_id, p))) > 0
)
"""
)

ROUTED_ENTITIES_SQL = (
    ROUTED_CTE
    + "SELECT seq, pos, ts, service, service_path, entity_id, sub_id, url FROM routed"
)

ROUTED_ATTRIBUTE_UPDATES_SQL = (
    ROUTED_CTE
    + r"""
SELECT r.seq, r.pos, r.sub_id, r.ts, r.service, r.service_path, r.entity_id,
       n.attr_name, n.attr_type, n.attr_value
FROM routed r JOIN notified n ON n.seq = r.seq AND n.pos = r.pos
WHERE r.attrs IS NULL OR list_contains(r.attrs, n.attr_name)
"""
)

ENTITY_ATTRIBUTES_SQL = (
    WRITES_CTE
    + r"""
SELECT seq, ts, service, service_path, pos, entity_id, entity_type, attr_name, attr_type,
       attr_value
FROM notified
"""
)

NOTIFICATION_INTAKE_SQL = (
    WRITES_CTE
    + r"""
SELECT e.seq, e.ts, e.service, e.service_path, e.pos, q.body ->> '$.subscriptionId' AS subscription_id,
       e.entity_id, e.ent ->> '$.type' AS entity_type,
       CAST((SELECT count(*) FROM notified nf WHERE nf.seq = e.seq AND nf.pos = e.pos) AS INTEGER)
         AS n_attrs
FROM ent e JOIN q ON q.seq = e.seq
"""
)

SUBSCRIPTION_DELIVERY_COUNTS_SQL = (
    ROUTED_CTE
    + r""",
delivered AS (
  SELECT r.seq, r.pos, r.sub_id, r.ts, r.service, r.service_path, r.entity_id,
         (SELECT count(*) FROM notified n
          WHERE n.seq = r.seq AND n.pos = r.pos
            AND (r.attrs IS NULL OR list_contains(r.attrs, n.attr_name))) AS n_attrs
  FROM routed r
)
SELECT sub_id, service, service_path, CAST(date_trunc('day', ts) AS DATE) AS day,
       count(*) AS deliveries, sum(n_attrs) AS attribute_updates,
       count(DISTINCT entity_id) AS entities
FROM delivered
GROUP BY sub_id, service, service_path, CAST(date_trunc('day', ts) AS DATE)
"""
)
