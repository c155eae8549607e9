"""End-to-end jobs: results, sinks read back, reruns and sliced input."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duckdb_rows
from thermowatch.plans import (
    detectors,
    jobs,
    measures_sql,
    routing,
    routing_sql,
)
from thermowatch.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_alert_feed_and_outbox(spark, medium_dir, scratch_dir):
    feed = jobs.alert_feed_job(spark, medium_dir, scratch_dir)
    expected = detectors.alert_messages(spark, medium_dir).select(*jobs.FEED_COLUMNS)
    assert _rows(feed) == _rows(expected)
    outbox = spark.read.parquet(f"{scratch_dir}/outbox")
    digests = spark.read.parquet(f"{scratch_dir}/digests")
    n_alerts = feed.where("detector <> 'timeout'").count()
    assert outbox.count() == n_alerts + digests.count()
    assert outbox.select("message_id").distinct().count() == outbox.count()
    assert outbox.where("detector = 'timeout' AND entity_id IS NOT NULL").count() == 0


def test_measure_alert_job_matches_reference(spark, medium_dir, scratch_dir):
    alerts = jobs.measure_alert_job(spark, medium_dir, scratch_dir)
    assert assert_same_rows(alerts, medium_dir, measures_sql.MEASURE_ALERT_JOB_SQL) > 0
    quarantine = spark.read.parquet(f"{scratch_dir}/quarantine/measures")
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert {"unknown_key", "unknown_device", "odd_fields", "empty_payload"} <= reasons


def test_measure_ingest_job_and_rerun(spark, medium_dir, scratch_dir):
    updates = jobs.measure_ingest_job(spark, medium_dir, scratch_dir)
    n = assert_same_rows(updates, medium_dir, measures_sql.MEASURE_UPDATES_SQL)
    assert n > 0
    assert jobs.measure_ingest_job(spark, medium_dir, scratch_dir).count() == n


def test_registry_load_job(spark, medium_dir, scratch_dir):
    devices = jobs.registry_load_job(spark, medium_dir, scratch_dir)
    assert_same_rows(devices, medium_dir, measures_sql.LOAD_DEVICE_REGISTRY_SQL)
    conflicts = spark.read.parquet(f"{scratch_dir}/registration_conflicts")
    registrations = read_table(spark, medium_dir, "device_registrations").count()
    assert conflicts.count() == registrations - devices.count()


def test_notification_intake_job(spark, medium_dir, scratch_dir):
    entities = jobs.notification_intake_job(spark, medium_dir, scratch_dir)
    assert assert_same_rows(entities, medium_dir, routing_sql.NOTIFICATION_INTAKE_SQL) > 0
    quarantine = spark.read.parquet(f"{scratch_dir}/quarantine/notifications")
    _, bad = duckdb_rows(
        medium_dir,
        "SELECT count(DISTINCT seq) FROM notifications WHERE NOT coalesce(CASE WHEN "
        "json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.data') = "
        "'ARRAY' END, false)",
    )
    assert quarantine.count() == bad[0][0]


def test_history_archive_job_rerun_and_slices(spark, medium_dir, scratch_dir):
    history = jobs.history_archive_job(spark, medium_dir, scratch_dir)
    expected = detectors.entity_attributes(spark, medium_dir)
    n = history.count()
    first = _rows(history)
    assert n == expected.count()
    assert jobs.history_archive_job(spark, medium_dir, scratch_dir).count() == n

    raw = read_table(spark, medium_dir, "notifications")
    cut = raw.approxQuantile("seq", [0.5], 0.0)[0]
    sliced = f"{scratch_dir}/sliced_history"
    jobs.append_history(raw.where(F.col("seq") > cut), sliced)
    jobs.append_history(raw.where(F.col("seq") <= cut), sliced)
    jobs.append_history(raw, sliced)
    again = spark.read.parquet(sliced).select(*jobs.HISTORY_COLUMNS)
    assert _rows(again) == first
    assert {p for p in os.listdir(sliced) if p.startswith("service=")}


def test_subscription_routing_job_rerun(spark, medium_dir, scratch_dir):
    deliveries = jobs.subscription_routing_job(spark, medium_dir, scratch_dir)
    expected = routing.routed_attribute_updates(spark, medium_dir)
    assert _rows(deliveries) == _rows(expected.select(*deliveries.columns))
    n = deliveries.count()
    again = jobs.subscription_routing_job(spark, medium_dir, scratch_dir)
    assert again.count() == n


def test_alert_outbox_query_is_stable_across_reruns(spark, small_dir, scratch_dir):
    first = jobs.alert_outbox(spark, small_dir, scratch_dir)
    rows = {(r.message_id, r.detector, r.text) for r in first.collect()}
    messages = detectors.alert_messages(spark, small_dir)
    digests = detectors.timeout_digest(spark, small_dir)
    expected = messages.where("detector <> 'timeout'").count() + digests.count()
    assert len(rows) == first.count() == expected
    assert {r.channel for r in first.collect()} == {"@ops-alerts"}
    again = jobs.alert_outbox(spark, small_dir, scratch_dir)
    assert {(r.message_id, r.detector, r.text) for r in again.collect()} == rows
    assert again.count() == expected


def test_append_keeps_null_keys_single_and_text_partitions_text(spark, scratch_dir):
    from thermowatch.sinks.tables import append_new

    rows = [(1, None, "2024", "a"), (1, 2, "2024", "b"), (1, 2, "2025", "b")]
    df = spark.createDataFrame(rows, "seq long, pos int, service string, name string")
    for part in (df.limit(2), df, df):
        append_new(part, scratch_dir, ["seq", "pos", "service"], ["service"])
    stored = spark.read.schema(df.schema).parquet(scratch_dir).select(df.columns).collect()
    assert sorted(map(str, stored)) == sorted(map(str, df.collect()))


def test_partitioned_writes_leave_one_file_for_each_small_partition(spark, scratch_dir):
    from thermowatch.sinks.tables import append_new, overwrite_partitions

    df = spark.range(0, 3000, 1, 8).withColumn("service", F.concat(F.lit("s"), F.col("id") % 3))
    append_new(df, f"{scratch_dir}/a", ["id"], ["service"])
    overwrite_partitions(df, f"{scratch_dir}/b", ["service"])
    for name in "ab":
        files = spark.read.parquet(f"{scratch_dir}/{name}").select(F.input_file_name()).distinct()
        assert files.count() == 3


def test_append_skips_partitions_without_new_rows(spark, scratch_dir):
    from thermowatch.sinks import tables

    df = spark.range(300).select("id", F.when(F.col("id") % 5 > 0, F.concat(F.lit("s"), F.col("id") % 5)).alias("service"))
    tables.append_new(df, scratch_dir, ["id", "service"], ["service"])
    existing = spark.read.schema(df.schema).parquet(scratch_dir)
    found = tables._in_partitions_of(existing, df.where("id in (3, 4, 5)"), ["service"])
    assert {r.service for r in found.select("service").distinct().collect()} == {"s3", "s4", None}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan
    tables.append_new(df.where("id < 9"), scratch_dir, ["id", "service"], ["service"])
    assert existing.count() == 300
