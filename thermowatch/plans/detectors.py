"""Ingest and detector queries over the landed notifications.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame; nothing
is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermowatch.functions.ordered import drop_copies
from thermowatch.operators import alerts as al
from thermowatch.operators import readings as rd
from thermowatch.operators import rise as rs
from thermowatch.operators import threshold as th
from thermowatch.operators import timeout as to
from thermowatch.plans import inputs
from thermowatch.sources import notifications as nt
from thermowatch.sources.tables import read_table


def entity_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per attribute of every entity of every distinct notification."""
    entities = inputs.notification_entities(spark, tables_dir)
    return drop_copies(nt.attribute_rows(entities), ["seq", "pos", "attr_name"])


def extract_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature readings in float32, one per entity of each distinct notification."""
    return inputs.readings(spark, tables_dir).select(*rd.READING_COLUMNS)


def reading_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities without a usable temperature, with the reason."""
    classified = inputs.classified_readings(spark, tables_dir)
    return drop_copies(rd.rejects_from_classified(classified), ["seq", "pos"])


def heartbeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entity occurrence of a distinct parsed notification."""
    return inputs.heartbeats(spark, tables_dir)


def tenant_readings(
    spark: SparkSession,
    tables_dir: str,
    service: str = "campus_east",
    service_path: str = "/rooms",
) -> DataFrame:
    """Readings of one tenant; the filter is applied before parsing."""
    raw = read_table(spark, tables_dir, "notifications")
    scoped = rd.in_scope(raw, service, service_path)
    entities = nt.entities_from_raw(scoped, inputs.TEMPERATURE)
    return drop_copies(rd.extract_readings(entities), ["seq", "pos"])


def threshold_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band-change alerts per sensor (hot at or above 60, cold at or below 15)."""
    readings = inputs.readings_with_copies(spark, tables_dir)
    return th.threshold_alerts(readings, 15.0, 60.0)


def alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fire or freeze of a sensor, from its alert to its clearing, with its peak."""
    readings = inputs.readings_with_copies(spark, tables_dir)
    return th.band_episodes(readings, 15.0, 60.0)


def window_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last reading per sensor and 20 s window sliding every 10 s."""
    deltas = rs.window_deltas(inputs.readings(spark, tables_dir), "20 seconds", "10 seconds")
    return deltas.select(*rs.DELTA_COLUMNS)


def rise_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts when a sensor starts or stops warming by at least 3 in a window."""
    # Repeated deliveries change neither end of a window.
    readings = inputs.readings_with_copies(spark, tables_dir)
    return rs.rise_alerts(rs.window_deltas(readings, "20 seconds", "10 seconds"), 3.0)


def timeout_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silence and return alerts on the arrival clock, timeout 10 s."""
    return to.timeout_alerts(inputs.heartbeats_with_copies(spark, tables_dir), 10)


def timeout_alerts_deadline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silence alerts on a per-sensor deadline, timeout 10 s."""
    return to.timeout_alerts_deadline(inputs.heartbeats(spark, tables_dir), 10)


def timeout_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One message per arrival that caused timeout or recovery lines."""
    digest = to.timeout_digest(timeout_alerts(spark, tables_dir))
    return digest.select("service", "service_path", "ts", "seq", "message", "n_lines")


def sensor_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest arrival of each sensor in whole seconds."""
    return to.last_seen(inputs.heartbeats(spark, tables_dir))


def sensor_downtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each silence of a sensor: last heartbeat, noticed at, returned at."""
    return to.sensor_downtime(inputs.heartbeats(spark, tables_dir), 10)


def alert_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All alerts of the three detectors with their rendered messages."""
    beats, readings = inputs.parsed_once(spark, tables_dir)
    merged = al.merge_alerts(
        th.threshold_alerts(readings, 15.0, 60.0),
        rs.rise_alerts(rs.window_deltas(readings, "20 seconds", "10 seconds"), 3.0),
        to.timeout_alerts(beats, 10),
    )
    return al.render_messages(merged)
