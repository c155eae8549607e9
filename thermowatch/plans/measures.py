"""Queries over the device gateway's request log and the device registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.operators import delivery
from thermowatch.operators import measures as ms
from thermowatch.operators import registry as rg
from thermowatch.operators import timeout
from thermowatch.operators.readings import heartbeats, reading_reason
from thermowatch.plans import inputs
from thermowatch.sources import measures as src
from thermowatch.sources.tables import read_table


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded requests, one per distinct seq (copies dropped on the narrow log rows)."""
    log = read_table(spark, tables_dir, "measure_log").dropDuplicates(["seq"])
    return src.decode_requests(log)


def _holding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rg.holding_registrations(read_table(spark, tables_dir, "device_registrations"))


def _resolved_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    accepted, _ = ms.match_service_group(
        _requests(spark, tables_dir), read_table(spark, tables_dir, "service_groups")
    )
    devices = rg.device_dimension(_holding(spark, tables_dir))
    return ms.resolve_requests(accepted, devices)


def decode_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per object-value pair of each decodable measure request."""
    return src.explode_pairs(_requests(spark, tables_dir))


def measure_decode_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure requests that cannot be decoded, with the reason."""
    return src.decode_rejects(_requests(spark, tables_dir))


def accepted_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded pairs whose API key and resource belong to a group of the tenant."""
    accepted, _ = ms.match_service_group(
        _requests(spark, tables_dir), read_table(spark, tables_dir, "service_groups")
    )
    return src.explode_pairs(accepted)


def unknown_key_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded requests whose API key and resource match no service group."""
    _, unknown = ms.match_service_group(
        _requests(spark, tables_dir), read_table(spark, tables_dir, "service_groups")
    )
    return unknown.select(
        "seq", "ts", "service", "service_path", "resource", "apikey", "device_id"
    )


def resolved_measure_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted pairs mapped to entity attribute updates through the registry."""
    return ms.attribute_updates(_resolved_requests(spark, tables_dir))


def unresolved_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted pairs of unknown devices or unregistered object ids."""
    return ms.unresolved_pairs(_resolved_requests(spark, tables_dir))


def static_attribute_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's constant attributes, once per resolved measure request."""
    return ms.static_attribute_updates(_resolved_requests(spark, tables_dir))


def load_device_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The device dimension: the first registration of each device holds."""
    return rg.device_table(_holding(spark, tables_dir))


def device_attribute_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wire aliases of each registered device, from its holding registration."""
    return rg.device_attribute_map(_holding(spark, tables_dir))


def measure_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved pair updates and constant-attribute updates together."""
    resolved = _resolved_requests(spark, tables_dir)
    pairs = ms.attribute_updates(resolved)
    statics = ms.static_attribute_updates(resolved).withColumn(
        "pos", F.lit(None).cast("int")
    )
    return pairs.unionByName(statics.select(*ms.UPDATE_COLUMNS))


def measure_timeout_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silence and return alerts per device, from the measures that update an entity."""
    updates = resolved_measure_updates(spark, tables_dir)
    # The detector watches entities; here each device is one.
    beats = updates.select(
        "seq", "ts", "service", "service_path", F.col("device_id").alias("entity_id"), F.lit(0).alias("pos")
    ).distinct()
    beats = inputs.computed_once(beats, "device_beats") or beats
    alerts = timeout.timeout_alerts(heartbeats(beats)).withColumnRenamed("entity_id", "device_id")
    device = ["service", "service_path", "device_id"]
    named = alerts.join(_holding(spark, tables_dir).select(*device, "entity_id"), device)
    return named.select(*device, "entity_id", "ts", "seq", "kind")


def measure_delivery_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity and hour, how many device temperatures were notified unchanged within a minute."""
    updates = resolved_measure_updates(spark, tables_dir)
    usable = (F.col("attr_name") == "temperature") & reading_reason(F.col("attr_value")).isNull()
    measured = updates.where(usable).withColumn("value", F.col("attr_value").try_cast("float"))
    measured = measured.select(*delivery.ENTITY, "ts", "value")
    measured = inputs.computed_once(measured, "measured") or measured
    checked = delivery.confirm_measures(measured, inputs.readings(spark, tables_dir), seconds=60)
    return delivery.hourly_delivery(checked)
