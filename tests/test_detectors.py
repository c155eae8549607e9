"""Detector queries against reference SQL on the landed tables."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same_rows
from thermowatch.plans import detectors, detectors_sql, reports


def test_extract_readings_matches_reference(spark, medium_dir):
    df = detectors.extract_readings(spark, medium_dir)
    n = assert_same_rows(df, medium_dir, detectors_sql.EXTRACT_READINGS_SQL)
    assert n > 0


def test_threshold_alerts_match_reference(spark, medium_dir):
    df = detectors.threshold_alerts(spark, medium_dir)
    n = assert_same_rows(df, medium_dir, detectors_sql.THRESHOLD_ALERTS_SQL)
    assert n > 0


def test_window_deltas_match_reference(spark, medium_dir):
    df = detectors.window_deltas(spark, medium_dir)
    assert assert_same_rows(df, medium_dir, detectors_sql.WINDOW_DELTAS_SQL) > 0


def test_rise_alerts_match_reference(spark, medium_dir):
    df = detectors.rise_alerts(spark, medium_dir)
    assert assert_same_rows(df, medium_dir, detectors_sql.RISE_ALERTS_SQL) > 0


def test_timeout_alerts_match_reference(spark, medium_dir):
    df = detectors.timeout_alerts(spark, medium_dir)
    assert assert_same_rows(df, medium_dir, detectors_sql.TIMEOUT_ALERTS_SQL) > 0


def test_timeout_alerts_deadline_match_reference(spark, medium_dir):
    df = detectors.timeout_alerts_deadline(spark, medium_dir)
    assert assert_same_rows(df, medium_dir, detectors_sql.TIMEOUT_ALERTS_DEADLINE_SQL) > 0


def test_timeout_digest_matches_reference(spark, medium_dir):
    df = detectors.timeout_digest(spark, medium_dir)
    assert assert_same_rows(df, medium_dir, detectors_sql.TIMEOUT_DIGEST_SQL) > 0


def test_sensor_last_seen_matches_reference(spark, medium_dir):
    df = detectors.sensor_last_seen(spark, medium_dir)
    assert assert_same_rows(df, medium_dir, detectors_sql.SENSOR_LAST_SEEN_SQL) > 0


ODD_CASES = [
    ("extract_readings", "EXTRACT_READINGS_SQL"),
    ("reading_rejects", "READING_REJECTS_SQL"),
    ("heartbeats", "HEARTBEATS_QUERY_SQL"),
    ("threshold_alerts", "THRESHOLD_ALERTS_SQL"),
    ("window_deltas", "WINDOW_DELTAS_SQL"),
    ("rise_alerts", "RISE_ALERTS_SQL"),
    ("timeout_alerts", "TIMEOUT_ALERTS_SQL"),
    ("timeout_alerts_deadline", "TIMEOUT_ALERTS_DEADLINE_SQL"),
    ("timeout_digest", "TIMEOUT_DIGEST_SQL"),
    ("sensor_last_seen", "SENSOR_LAST_SEEN_SQL"),
    ("sensor_downtime", "SENSOR_DOWNTIME_SQL"),
    ("duplicate_deliveries", "DUPLICATE_DELIVERIES_SQL"),
    ("ingest_quality_hourly", "INGEST_QUALITY_HOURLY_SQL"),
    ("alert_counts_daily", "ALERT_COUNTS_DAILY_SQL"),
]


@pytest.mark.parametrize("query,sql", ODD_CASES)
def test_detector_queries_on_odd_tables(spark, query, sql):
    """The odd tables hold nulls, repeated deliveries and repeated keys."""
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    module = detectors if hasattr(detectors, query) else reports
    df = getattr(module, query)(spark, odd)
    assert_same_rows(df, odd, getattr(detectors_sql, sql))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alert_episodes_match_reference(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = detectors.alert_episodes(spark, tables)
    assert assert_same_rows(df, tables, detectors_sql.ALERT_EPISODES_SQL) > 0


def test_alert_episodes_pair_with_alerts(spark, small_dir):
    """Every fire or cold alert opens exactly one episode, and every closed
    episode ends at the next alert of its sensor."""
    episodes = detectors.alert_episodes(spark, small_dir)
    alerts = detectors.threshold_alerts(spark, small_dir)
    opening = alerts.where("kind IN ('fire', 'cold')")
    assert episodes.count() == opening.count()
    opened = episodes.join(
        opening.withColumnRenamed("ts", "started_at").withColumnRenamed("seq", "start_seq"),
        ["service", "service_path", "entity_id", "kind", "started_at", "start_seq"],
    )
    assert opened.count() == opening.count()
    closed = episodes.where("cleared_at IS NOT NULL").join(
        alerts.withColumnRenamed("ts", "cleared_at").withColumnRenamed("kind", "ended_by"),
        ["service", "service_path", "entity_id", "cleared_at", "ended_by"],
    )
    assert closed.count() == episodes.where("cleared_at IS NOT NULL").count()


def test_detectors_share_one_parse_of_the_notifications(spark, small_dir):
    for query in (detectors.alert_messages, reports.open_alert_state):
        assert not [f for f in query(spark, small_dir).inputFiles() if small_dir in f]
