"""Operational reports: ingest quality, deliveries, alert volumes, tuning statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.functions.text import parse_attribute
from thermowatch.operators import monitoring as mo
from thermowatch.operators import readings as rd
from thermowatch.operators import rise as rs
from thermowatch.operators import threshold as th
from thermowatch.operators import timeout as to
from thermowatch.operators import routing as rt
from thermowatch.plans import context, detectors, inputs, routing
from thermowatch.sources import notifications as nt
from thermowatch.sources.tables import read_table


def late_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notifications that land more than 30 minutes behind the latest time seen before them."""
    landed = read_table(spark, tables_dir, "notifications").select(
        "seq", "ts", "service", "service_path"
    )
    return mo.late_notifications(landed.dropDuplicates(["seq"]), 1800)


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notifications delivered more than once, with their number of copies."""
    return mo.duplicate_deliveries(read_table(spark, tables_dir, "notifications"))


def _notification_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = nt.parse_notifications(read_table(spark, tables_dir, "notifications"), inputs.TEMPERATURE)

    def reason(e):
        return rd.reading_reason(parse_attribute(e["temperature"])["value"])

    n_entities = F.when(F.col("data").isNull(), F.lit(0)).otherwise(F.size("data"))
    n_readings = F.when(F.col("data").isNull(), F.lit(0)).otherwise(
        F.size(F.filter("data", lambda e: reason(e).isNull()))
    )
    counts = parsed.select(
        "seq",
        "ts",
        "service",
        "service_path",
        "parsed",
        n_entities.alias("n_entities"),
        n_readings.alias("n_readings"),
    ).withColumn("n_rejected", F.col("n_entities") - F.col("n_readings"))
    return counts.dropDuplicates(["seq"])


def ingest_quality_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenant and hour: notifications, bad bodies, entities, readings and rejects."""
    return mo.ingest_quality_hourly(_notification_counts(spark, tables_dir))


def alert_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of alerts per tenant, UTC day, detector and kind."""
    return mo.alert_counts_daily(detectors.alert_messages(spark, tables_dir))


def unregistered_reporters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities that send notifications but were never created in their tenant."""
    created = context.created_entities(spark, tables_dir)
    return mo.unregistered_reporters(inputs.heartbeats(spark, tables_dir), created)


def gap_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of heartbeat gaps per tenant, to choose a timeout."""
    return mo.gap_quantiles(mo.heartbeat_gaps(inputs.heartbeats(spark, tables_dir)))


def active_sensors_hourly_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct sensors heard per tenant and hour."""
    return mo.active_sensors_hourly(inputs.heartbeats(spark, tables_dir))


def temperature_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily median and 95th percentile of temperature per sensor."""
    return mo.temperature_percentiles(inputs.readings(spark, tables_dir))


def open_alert_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sensors are hot, cold, rising or silent at the end of the data."""
    beats, readings = inputs.parsed_once(spark, tables_dir)
    banded = readings.withColumn("band", th.band(F.col("value"), 15.0, 60.0))
    windows = rs.window_deltas(readings).withColumn(
        "rising", F.col("delta") >= F.lit(3.0).cast("float")
    )
    timeouts = to.timeout_alerts(beats, 10)
    return mo.open_alert_state(beats, banded, windows, timeouts)


def sensor_flapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor hours with four or more band changes: noisy sensors, not real events."""
    return mo.sensor_flapping(detectors.threshold_alerts(spark, tables_dir), 4)


def subscription_delivery_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subscription and UTC day, how many entity copies and attributes were delivered."""
    routed = rt.project_attrs(routing.routed_with_attrs(spark, tables_dir))
    return mo.subscription_delivery_counts(routed)
