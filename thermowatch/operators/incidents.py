"""Site-wide fire incidents: fires of different sensors that overlap in time.

A sensor burns from the alert that reports a fire, or fast warming, until its next
alert of the same detector. Fires of one tenant that share an instant belong to one
incident, also when only other fires link them.

Overlaps are found on the tenant's timeline without gathering the tenant: a fire opens
an incident when it starts after the latest end of all fires before it. That latest
end, and the incident's start, are carried over time segments
(``functions.ordered``), so a site with many fires is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermowatch.functions.ordered import carry, running_max, time_segment

TENANT = ["service", "service_path"]
KEY = [*TENANT, "entity_id"]


def _burning(alerts: DataFrame, kind: str, order: list[str]) -> DataFrame:
    """Alerts of one kind with ``until``, the time of the key's next alert of any kind."""
    ahead = carry(alerts, KEY, order, F.col("ts"), "until", time_segment("ts"), forward=True)
    return ahead.where(F.col("kind") == kind).select(*KEY, F.col("ts").alias("started_at"), "until", "kind")


def fires(threshold_alerts: DataFrame, rise_alerts: DataFrame, readings: DataFrame) -> DataFrame:
    """``service, service_path, entity_id, kind, started_at, ended_at`` of every fire.

    One that no alert has ended lasts until the sensor's last reading, or is as short as
    its start if that is later.
    """
    burning = _burning(threshold_alerts, "fire", ["ts", "seq"]).unionByName(
        _burning(rise_alerts, "rising", ["ts"])
    )
    # Keys are compared as structs, in which null equals null.
    last = readings.groupBy(F.struct(*KEY).alias("_key")).agg(F.max("ts").alias("last_ts"))
    known = burning.withColumn("_key", F.struct(*KEY)).join(last, "_key", "left")
    ended_at = F.coalesce("until", F.greatest("last_ts", "started_at"))
    return known.select(*KEY, "kind", "started_at", ended_at.alias("ended_at"))


def with_incident(intervals: DataFrame, order: list[str]) -> DataFrame:
    """Add ``incident_start``: the earliest start of the chain of overlapping intervals.

    ``intervals`` has ``started_at`` and ``ended_at``, both inside. ``order`` begins with
    ``started_at`` and tells any two intervals of a tenant apart.
    """
    segment = time_segment("started_at")
    before = running_max(intervals, TENANT, order, F.col("ended_at"), "_latest_end", segment)
    apart = F.col("_latest_end").isNull() | (F.col("started_at") > F.col("_latest_end"))
    opening = F.when(apart, F.col("started_at"))
    return carry(before, TENANT, order, opening, "incident_start", segment, inclusive=True).drop("_latest_end")


def fire_incidents(burning: DataFrame, readings: DataFrame) -> DataFrame:
    """One row per incident of the ``fires``, with the highest reading of its sensors."""
    placed = with_incident(burning, ["started_at", "ended_at", "entity_id", "kind"])
    # Sensors are counted in two steps, so that no task holds all of a large incident.
    by_entity = placed.groupBy(*KEY, "incident_start").agg(
        F.min("started_at").alias("first_start"),
        F.max("ended_at").alias("last_end"),
        F.count(F.lit(1)).alias("n"),
    )
    incidents = by_entity.groupBy(*TENANT, "incident_start").agg(
        F.max("last_end").alias("ended_at"),
        F.min_by("entity_id", F.struct("first_start", "entity_id")).alias("first_entity_id"),
        F.sum("n").alias("n_fires"),
        F.count("entity_id").alias("n_entities"),
    )
    joined = by_entity.select(*KEY, "incident_start").join(
        incidents.select(*TENANT, "incident_start", "ended_at"), [*TENANT, "incident_start"]
    )
    peaks = _readings_within(joined, readings).groupBy(*TENANT, "incident_start").agg(F.max("value").alias("peak"))
    return incidents.join(peaks, [*TENANT, "incident_start"], "left").select(
        *TENANT,
        F.col("incident_start").alias("started_at"),
        "ended_at",
        "first_entity_id",
        "n_fires",
        "n_entities",
        "peak",
    )


def _readings_within(spans: DataFrame, readings: DataFrame) -> DataFrame:
    """Readings of an entity during one of its incidents, which never overlap.

    The incident in question is the last that began by then.
    """
    span = F.struct("incident_start", "ended_at")
    starts = spans.select(*KEY, F.col("incident_start").alias("ts"), span.alias("span"), F.lit(None).cast("float").alias("value"))
    rows = starts.unionByName(readings.select(*KEY, "ts", F.lit(None).cast(starts.schema["span"].dataType).alias("span"), "value"))
    placed = carry(
        rows.withColumn("_is_reading", F.col("span").isNull()),
        KEY,
        ["ts", "_is_reading"],
        F.col("span"),
        "within",
        time_segment("ts"),
    )
    inside = F.col("_is_reading") & (F.col("ts") <= F.col("within.ended_at"))
    return placed.where(inside).select(*KEY, "within.incident_start", "ts", "value")
