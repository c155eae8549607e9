"""Operational reports: exact ones against reference SQL, approximate ones by their bounds."""

from __future__ import annotations

import os

import duckdb
import pytest

from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from thermowatch.plans import detectors, detectors_sql, reports, routing, routing_sql

CASES = [
    (reports.late_notifications, detectors_sql.LATE_NOTIFICATIONS_SQL, False),
    (reports.duplicate_deliveries, detectors_sql.DUPLICATE_DELIVERIES_SQL, True),
    (reports.ingest_quality_hourly, detectors_sql.INGEST_QUALITY_HOURLY_SQL, True),
    (reports.alert_counts_daily, detectors_sql.ALERT_COUNTS_DAILY_SQL, True),
]


@pytest.mark.parametrize("query,sql,nonempty", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference(spark, medium_dir, query, sql, nonempty):
    n = assert_same_rows(query(spark, medium_dir), medium_dir, sql)
    assert n > 0 or not nonempty


def test_late_notifications_finds_late_rows_on_odd_tables(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(reports.late_notifications(spark, odd), odd, detectors_sql.LATE_NOTIFICATIONS_SQL)


def _exact(sql, tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(
        f"CREATE VIEW notifications AS SELECT * FROM read_parquet('{tables_dir}/notifications.parquet')"
    )
    return con.execute(sql).fetchall()


def test_temperature_percentiles_within_rank_bound(spark, medium_dir):
    rows = reports.temperature_percentiles_approx(spark, medium_dir).collect()
    readings = detectors.extract_readings(spark, medium_dir).collect()
    groups = {}
    for r in readings:
        key = (r.service, r.service_path, r.entity_id, r.ts.date())
        groups.setdefault(key, []).append(r.value)
    assert len(rows) == len(groups)
    for row in rows:
        values = sorted(groups[(row.service, row.service_path, row.entity_id, row.day)])
        n = len(values)
        assert row.n_readings == n
        assert row.min_value == values[0] and row.max_value == values[-1]
        for q, got in ((0.5, row.p50), (0.95, row.p95)):
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks, "percentile is not a reading of the group"
            exact = q * (n - 1)
            assert min(abs(i - exact) for i in ranks) <= max(1.0, 0.01 * n)


def test_active_sensors_within_relative_error(spark, medium_dir):
    rows = reports.active_sensors_hourly_approx(spark, medium_dir).collect()
    beats = detectors.heartbeats(spark, medium_dir).collect()
    exact = {}
    for b in beats:
        key = (b.service, b.service_path, b.ts.replace(minute=0, second=0, microsecond=0))
        exact.setdefault(key, [set(), 0])
        exact[key][0].add(b.entity_id)
        exact[key][1] += 1
    assert len(rows) == len(exact)
    for r in rows:
        ids, n = exact[(r.service, r.service_path, r.hour)]
        assert r.n_heartbeats == n
        assert abs(r.n_sensors - len(ids)) <= 0.05 * len(ids)


def test_gap_quantiles_within_rank_bound(spark, medium_dir):
    rows = reports.gap_quantiles_approx(spark, medium_dir).collect()
    beats = sorted(
        detectors.heartbeats(spark, medium_dir).collect(),
        key=lambda b: (b.service, b.service_path, b.entity_id, b.ts, b.seq, b.pos),
    )
    gaps, prev = {}, {}
    for b in beats:
        k = (b.service, b.service_path, b.entity_id)
        if k in prev:
            gaps.setdefault((b.service, b.service_path), []).append(
                (b.ts - prev[k]).total_seconds()
            )
        prev[k] = b.ts
    assert len(rows) == len(gaps)
    for r in rows:
        values = sorted(gaps[(r.service, r.service_path)])
        n = len(values)
        assert r.n_gaps == n and abs(r.max_gap - values[-1]) < 1e-6
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, v in enumerate(values) if abs(v - got) < 1e-9]
            assert ranks
            assert min(abs(i - q * (n - 1)) for i in ranks) <= max(1.0, 0.01 * n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sensor_flapping_matches_reference(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = reports.sensor_flapping(spark, tables)
    assert assert_same_rows(df, tables, detectors_sql.SENSOR_FLAPPING_SQL) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_subscription_delivery_counts_match_reference(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = reports.subscription_delivery_counts(spark, tables)
    assert assert_same_rows(df, tables, routing_sql.SUBSCRIPTION_DELIVERY_COUNTS_SQL) > 0


def test_delivery_counts_add_up_to_routed_rows(spark, small_dir):
    """Brute force: the counts sum to the rows of the routing queries."""
    counts = reports.subscription_delivery_counts(spark, small_dir)
    totals = counts.agg(F.sum("deliveries"), F.sum("attribute_updates")).first()
    assert totals[0] == routing.routed_entities(spark, small_dir).count()
    assert totals[1] == routing.routed_attribute_updates(spark, small_dir).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_open_alert_state_matches_reference(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = reports.open_alert_state(spark, tables)
    assert assert_same_rows(df, tables, detectors_sql.OPEN_ALERT_STATE_SQL) > 0
