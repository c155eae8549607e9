"""Reference SQL for the stream jobs whose final output a query can state.

After a run over everything landed, the silence alerts are those of the batch
query, and the windows are those that end at or before the watermark (largest
notification time minus the 30 minutes of lateness). Written for DuckDB over views
named after the landed tables; the test suite compares the stream output with it.
"""

from thermowatch.plans.detectors_sql import TIMEOUT_ALERTS_DEADLINE_SQL, WINDOW_DELTAS_CTE

TIMEOUT_ALERT_STREAM_SQL = (
    "WITH alerts AS ("
    # The stream ends at its last notification, with or without an entity in it.
    + TIMEOUT_ALERTS_DEADLINE_SQL.replace(
        "(SELECT max(sec) FROM heartbeats)", "(SELECT floor(epoch(max(ts))) FROM notifications)"
    )
    + ") SELECT service, service_path, entity_id, ts, seq, kind FROM alerts"
)

WINDOW_DELTA_STREAM_SQL = (
    WINDOW_DELTAS_CTE
    + r"""
SELECT service, service_path, entity_id, window_start, window_end, first_value, last_value,
       n_readings, delta
FROM window_deltas
WHERE window_end <= (SELECT max(ts) FROM notifications) - INTERVAL 30 MINUTE
"""
)
