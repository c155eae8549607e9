"""End-to-end batch jobs: landed tables in, tables, logs and outbox out.

Each job takes the folder of landed tables and an output folder (a fresh one
under ``spark.checkpoint.dir`` when omitted) and returns its main result read
back from what it wrote. Stages write their output as tables and the next
stage reads them, which keeps lineage short and lets a stage be retried on
its own. Reruns into the same output folder replace per-run tables and add
no copies to the append-only ones (outbox, history, quarantine).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.functions.ordered import drop_copies
from thermowatch.functions.time import utc_day
from thermowatch.operators import alerts as al
from thermowatch.operators import context as cx
from thermowatch.operators import measures as ms
from thermowatch.operators import readings as rd
from thermowatch.operators import registry as rg
from thermowatch.operators import rise as rs
from thermowatch.operators import routing as rt
from thermowatch.operators import threshold as th
from thermowatch.operators import timeout as to
from thermowatch.session import new_run_dir
from thermowatch.sinks import alerts as sk
from thermowatch.sinks.tables import VersionedTable, append_new, overwrite, overwrite_partitions
from thermowatch.sources import creates as cr
from thermowatch.sources import measures as msrc
from thermowatch.sources import notifications as nt
from thermowatch.sources import subscriptions as sb
from thermowatch.sources.tables import read_table

DEFAULT_CHANNEL = "@ops-alerts"
TEMPERATURE = ("temperature",)

THRESHOLD_JOB_COLUMNS = [
    "service",
    "service_path",
    "entity_id",
    "ts",
    "seq",
    "kind",
    "raw_value",
    "message",
]
RISE_JOB_COLUMNS = ["service", "service_path", "entity_id", "ts", "kind", "message"]
FEED_COLUMNS = [
    "service",
    "service_path",
    "entity_id",
    "ts",
    "seq",
    "detector",
    "kind",
    "raw_value",
    "message",
]
HISTORY_COLUMNS = [
    "seq",
    "ts",
    "day",
    "service",
    "service_path",
    "pos",
    "entity_id",
    "entity_type",
    "attr_name",
    "attr_type",
    "attr_value",
]


def out_folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return (out_dir or new_run_dir(spark, name)).rstrip("/")


def write_read(df: DataFrame, path: str, partition_cols=None) -> DataFrame:
    overwrite(df, path, partition_cols)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- intake


def notification_intake(raw: DataFrame, out: str) -> DataFrame:
    """Classify every distinct notification entity once and keep the table.

    Writes ``<out>/intake`` (entities with reading or reason, unreadable
    bodies) and ``<out>/quarantine/notifications`` (every row with a reason)
    and returns the intake table.
    """
    rows = drop_copies(rd.classify_notifications(nt.parse_texts(raw, *TEMPERATURE)), ["seq", "pos"])
    intake = write_read(rows, f"{out}/intake")
    quarantine = intake.where(F.col("reason").isNotNull())
    overwrite(quarantine, f"{out}/quarantine/notifications")
    return intake


def intake_readings(intake: DataFrame) -> DataFrame:
    return intake.where(F.col("pos").isNotNull() & F.col("reason").isNull()).select(
        *rd.READING_COLUMNS
    )


def _heartbeats(intake: DataFrame) -> DataFrame:
    return rd.heartbeats(intake.where(F.col("pos").isNotNull()))


# ---------------------------------------------------------------- detectors


def _threshold(intake: DataFrame) -> DataFrame:
    alerts = th.threshold_alerts(intake_readings(intake), 15.0, 60.0)
    return al.render_messages(alerts)


def _rise(intake: DataFrame) -> DataFrame:
    deltas = rs.window_deltas(intake_readings(intake), "20 seconds", "10 seconds")
    alerts = rs.rise_alerts(deltas, 3.0).withColumn("raw_value", F.lit(None).cast("string"))
    return al.render_messages(alerts)


def _timeouts(intake: DataFrame) -> DataFrame:
    return to.timeout_alerts(_heartbeats(intake), 10)


def threshold_alert_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    channel: str = DEFAULT_CHANNEL,
) -> DataFrame:
    """Landed notifications to band-change alerts, alert log and outbox."""
    out = out_folder(spark, out_dir, "threshold_alert_job")
    intake = notification_intake(read_table(spark, tables_dir, "notifications"), out)
    alerts = write_read(_threshold(intake).select(*THRESHOLD_JOB_COLUMNS), f"{out}/alerts")
    sk.write_alert_log(alerts, f"{out}/logs", "threshold")
    sk.write_outbox(sk.outbox_rows(alerts, "threshold", channel), f"{out}/outbox")
    return alerts


def rise_alert_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    channel: str = DEFAULT_CHANNEL,
) -> DataFrame:
    """Landed notifications to rise alerts, alert log and outbox."""
    out = out_folder(spark, out_dir, "rise_alert_job")
    intake = notification_intake(read_table(spark, tables_dir, "notifications"), out)
    alerts = write_read(_rise(intake).select(*RISE_JOB_COLUMNS), f"{out}/alerts")
    sk.write_alert_log(alerts, f"{out}/logs", "rise")
    sk.write_outbox(sk.outbox_rows(alerts, "rise", channel), f"{out}/outbox")
    return alerts


def timeout_alert_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    channel: str = DEFAULT_CHANNEL,
) -> DataFrame:
    """Landed notifications to silence digests, alert log and outbox."""
    out = out_folder(spark, out_dir, "timeout_alert_job")
    intake = notification_intake(read_table(spark, tables_dir, "notifications"), out)
    alerts = write_read(_timeouts(intake), f"{out}/alerts")
    digests = write_read(to.timeout_digest(alerts), f"{out}/digests")
    sk.write_alert_log(digests, f"{out}/logs", "timeout")
    sk.write_outbox(sk.outbox_rows(digests, "timeout", channel), f"{out}/outbox")
    return digests.select(
        "service", "service_path", "ts", "seq", "message", "n_timeouts", "n_recovered"
    )


def _feed(spark: SparkSession, tables_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the merged alert feed and the timeout digests; return both."""
    intake = notification_intake(read_table(spark, tables_dir, "notifications"), out)
    timeouts = write_read(_timeouts(intake), f"{out}/timeout_alerts")
    merged = al.merge_alerts(_threshold(intake), _rise(intake), timeouts)
    feed = write_read(al.render_messages(merged).select(*FEED_COLUMNS), f"{out}/feed")
    digests = write_read(to.timeout_digest(timeouts), f"{out}/digests")
    return feed, digests


def _write_feed_sinks(feed: DataFrame, digests: DataFrame, out: str, channel: str) -> None:
    for detector in ("threshold", "rise"):
        sk.write_alert_log(feed.where(F.col("detector") == detector), f"{out}/logs", detector)
    sk.write_alert_log(digests, f"{out}/logs", "timeout")
    alerts = sk.outbox_rows(feed.where(F.col("detector") != "timeout"), None, channel)
    sk.write_outbox(alerts.unionByName(sk.outbox_rows(digests, "timeout", channel)), f"{out}/outbox")


def alert_feed_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    channel: str = DEFAULT_CHANNEL,
) -> DataFrame:
    """All three detectors on notifications: one merged, rendered feed."""
    out = out_folder(spark, out_dir, "alert_feed_job")
    feed, digests = _feed(spark, tables_dir, out)
    _write_feed_sinks(feed, digests, out, channel)
    return feed


def alert_logs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes one text log per detector and returns the lines read back."""
    out = out_folder(spark, out_dir, "alert_logs")
    feed, digests = _feed(spark, tables_dir, out)
    for detector in ("threshold", "rise"):
        sk.write_alert_log(feed.where(F.col("detector") == detector), f"{out}/logs", detector)
    sk.write_alert_log(digests, f"{out}/logs", "timeout")
    return sk.read_alert_logs(spark, f"{out}/logs")


def alert_outbox(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    channel: str = DEFAULT_CHANNEL,
) -> DataFrame:
    """Pending chat messages, one per threshold or rise alert and per digest."""
    out = out_folder(spark, out_dir, "alert_outbox")
    feed, digests = _feed(spark, tables_dir, out)
    alerts = sk.outbox_rows(feed.where(F.col("detector") != "timeout"), None, channel)
    sk.write_outbox(alerts.unionByName(sk.outbox_rows(digests, "timeout", channel)), f"{out}/outbox")
    return sk.read_outbox(spark, f"{out}/outbox")


# ---------------------------------------------------------------- measures


def measure_stage(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Decode, check and resolve measure requests once; quarantine what fails.

    Returns the resolved requests table (one row per accepted request).
    """
    log = read_table(spark, tables_dir, "measure_log").dropDuplicates(["seq"])
    requests = write_read(msrc.decode_requests(log), f"{out}/requests")
    groups = read_table(spark, tables_dir, "service_groups")
    accepted, unknown = ms.match_service_group(requests, groups)
    holding = rg.holding_registrations(read_table(spark, tables_dir, "device_registrations"))
    resolved = write_read(
        ms.resolve_requests(accepted, rg.device_dimension(holding)), f"{out}/resolved"
    )
    quarantine = (
        msrc.decode_rejects(requests)
        .select("seq", "ts", "service", "service_path", F.lit(None).cast("int").alias("pos"),
                F.col("payload").alias("detail"), "reason")
        .unionByName(
            unknown.select("seq", "ts", "service", "service_path",
                           F.lit(None).cast("int").alias("pos"), F.col("apikey").alias("detail"),
                           F.lit("unknown_key").alias("reason"))
        )
        .unionByName(
            ms.unresolved_pairs(resolved).select(
                "seq", "ts", "service", "service_path", "pos",
                F.col("object_id").alias("detail"), "reason")
        )
    )
    append_new(quarantine, f"{out}/quarantine/measures", ["seq", "pos", "detail", "reason"])
    return resolved


def measure_ingest_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Raw measure log to entity attribute updates, rejects quarantined by reason."""
    out = out_folder(spark, out_dir, "measure_ingest_job")
    resolved = measure_stage(spark, tables_dir, out)
    pairs = ms.attribute_updates(resolved)
    statics = ms.static_attribute_updates(resolved).withColumn("pos", F.lit(None).cast("int"))
    updates = pairs.unionByName(statics.select(*ms.UPDATE_COLUMNS))
    append_new(updates, f"{out}/updates", ["seq", "pos", "attr_name"])
    return spark.read.parquet(f"{out}/updates")


def measure_alert_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    channel: str = DEFAULT_CHANNEL,
) -> DataFrame:
    """Band-change alerts from raw device measures, resolved through the registry."""
    out = out_folder(spark, out_dir, "measure_alert_job")
    resolved = measure_stage(spark, tables_dir, out)
    temps = ms.attribute_updates(resolved).where(F.col("attr_name") == "temperature")
    classified = temps.select(
        "service", "service_path", "entity_id", "ts", "seq", "pos",
        F.col("attr_value").alias("raw_value"),
        F.col("attr_value").try_cast("float").alias("value"),
        rd.reading_reason(F.col("attr_value")).alias("reason"),
    )
    append_new(
        classified.where(F.col("reason").isNotNull()),
        f"{out}/quarantine/measure_readings",
        ["seq", "pos"],
    )
    readings = classified.where(F.col("reason").isNull()).select(*rd.READING_COLUMNS)
    alerts = al.render_messages(th.threshold_alerts(readings, 15.0, 60.0))
    alerts = write_read(alerts.select(*THRESHOLD_JOB_COLUMNS), f"{out}/alerts")
    sk.write_alert_log(alerts, f"{out}/logs", "threshold")
    sk.write_outbox(sk.outbox_rows(alerts, "threshold", channel), f"{out}/outbox")
    return alerts


def registry_load_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Registry dimensions: devices, alias map, service groups, conflicts."""
    out = out_folder(spark, out_dir, "registry_load_job")
    registrations = read_table(spark, tables_dir, "device_registrations")
    holding = write_read(rg.holding_registrations(registrations), f"{out}/holding")
    devices = write_read(rg.device_table(holding), f"{out}/devices")
    overwrite(rg.device_attribute_map(holding), f"{out}/device_attribute_map")
    overwrite(read_table(spark, tables_dir, "service_groups"), f"{out}/service_groups")
    overwrite(rg.registration_conflicts(registrations, holding), f"{out}/registration_conflicts")
    return devices


# ---------------------------------------------------------------- entities


def notification_intake_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Landed notifications to clean entity rows; unreadable bodies quarantined."""
    out = out_folder(spark, out_dir, "notification_intake_job")
    parsed = nt.parse_notifications(read_table(spark, tables_dir, "notifications"))
    staged = write_read(
        parsed.select("seq", "ts", "service", "service_path", "body", "subscription_id", "data",
                      "parsed").dropDuplicates(["seq"]),
        f"{out}/staged",
    )
    append_new(nt.quarantined_bodies(staged), f"{out}/quarantine/notifications", ["seq"])
    entities = nt.explode_entities(staged).select(
        "seq",
        "ts",
        "service",
        "service_path",
        "pos",
        "subscription_id",
        "entity_id",
        "entity_type",
        F.size("attrs").cast("int").alias("n_attrs"),
    )
    return write_read(entities, f"{out}/entities")


def history_rows(raw: DataFrame) -> DataFrame:
    """Archive rows: every notified attribute value with its UTC day."""
    rows = nt.attribute_rows(nt.entities_from_raw(raw))
    return rows.withColumn("day", utc_day(F.col("ts"))).select(*HISTORY_COLUMNS)


def append_history(raw: DataFrame, history_dir: str) -> None:
    """Append a batch of landed notifications to the history archive, once."""
    append_new(
        history_rows(raw), history_dir, ["seq", "pos", "attr_name"], ["service", "day"]
    )


def history_archive_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Every notified attribute value appended to a partitioned history table."""
    out = out_folder(spark, out_dir, "history_archive_job")
    raw = read_table(spark, tables_dir, "notifications")
    append_history(raw, f"{out}/history")
    bad = nt.quarantined_bodies(nt.parse_notifications(raw, ()))
    append_new(bad, f"{out}/quarantine/notifications", ["seq"])
    return spark.read.schema(history_rows(raw).schema).parquet(f"{out}/history").select(*HISTORY_COLUMNS)


def subscription_routing_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Notified changes routed to every matching subscription, one table per subscription."""
    out = out_folder(spark, out_dir, "subscription_routing_job")
    rules = write_read(
        sb.load_subscriptions(read_table(spark, tables_dir, "subscription_docs")),
        f"{out}/subscriptions",
    )
    entities = nt.entities_from_raw(read_table(spark, tables_dir, "notifications"))
    entities = write_read(entities.dropDuplicates(["seq", "pos"]), f"{out}/entities")
    deliveries = rt.routed_attribute_rows(rt.route_stored(entities, rules))
    overwrite_partitions(deliveries, f"{out}/deliveries", ["sub_id"])
    return spark.read.schema(deliveries.schema).parquet(f"{out}/deliveries").select(
        "seq", "pos", "sub_id", "ts", "service", "service_path", "entity_id", "attr_name",
        "attr_type", "attr_value",
    )


# ---------------------------------------------------------------- context state

STATE_TABLE_COLUMNS = cx.STATE_COLUMNS


def context_writes(
    notifications: DataFrame | None,
    changes: DataFrame | None,
    created: DataFrame | None,
) -> DataFrame:
    """All write rows of the given inputs in the common write layout."""
    parts = []
    if created is not None:
        parts.append(cx.create_writes(created))
    if notifications is not None:
        parts.append(cx.notification_writes(nt.attribute_rows(nt.entities_from_raw(notifications))))
    if changes is not None:
        parts.append(cx.change_writes(changes))
    writes = parts[0]
    for p in parts[1:]:
        writes = writes.unionByName(p)
    return writes


def merge_into_state(state: VersionedTable, writes: DataFrame) -> DataFrame:
    """Merge a batch of writes into the state table and commit a new version.

    The table keeps, per attribute key, the latest create/notification write
    and the latest change; merging takes the later of each, so reruns and
    slices in any order give the same table. Keys that so far only have a
    change are kept too (a later slice may bring the write the change
    builds on) but are not part of the visible state. Returns the visible
    state.
    """
    batch = cx.state_components(writes)
    previous = state.read()
    if previous is not None:
        batch = cx.merge_components(
            previous.select(*cx.ATTR_KEY, "last_write", "last_change").unionByName(batch)
        )
    state.write(cx.with_current_value(batch))
    return read_state(state)


def read_state(state: VersionedTable) -> DataFrame | None:
    """The visible current-state rows of a state table."""
    table = state.read()
    if table is None:
        return None
    return table.where(F.col("last_write").isNotNull())


def context_state_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Creates, notifications and direct writes merged into a current-state table.

    The input may come in slices, in any order, one run each. A later slice can
    still bring the create that holds an entity, or the write that a change
    builds on. All creates and changes are therefore kept and judged again;
    of notifications only the first and the last write of each attribute are.
    """
    out = out_folder(spark, out_dir, "context_state_job")
    append_new(read_table(spark, tables_dir, "entity_creates"), f"{out}/creates", ["seq"])
    parsed = cr.parse_creates(spark.read.parquet(f"{out}/creates"))
    holding = cr.holding_creates(parsed)
    overwrite(cr.create_conflicts(parsed, holding), f"{out}/create_conflicts")
    created = write_read(cx.create_writes(cr.created_attributes(holding)), f"{out}/created")

    notifications = read_table(spark, tables_dir, "notifications")
    notified = write_read(context_writes(notifications, None, None), f"{out}/notified")
    first = VersionedTable(spark, f"{out}/first_writes")
    before = first.read()
    first.write(cx.first_writes(notified if before is None else
                                before.unionByName(cx.first_writes(notified))))
    changes = read_table(spark, tables_dir, "attr_changes").dropDuplicates(["seq"])
    append_new(changes, f"{out}/changes", ["seq"])
    known = first.read().unionByName(cx.first_writes(created))
    refused = cx.refused_changes(spark.read.parquet(f"{out}/changes"), known)
    overwrite(refused, f"{out}/change_rejects")

    updates = VersionedTable(spark, f"{out}/updates")
    merge_into_state(updates, notified.unionByName(cx.change_writes(changes)))
    components = updates.read().select(*cx.ATTR_KEY, "last_write", "last_change")
    components = cx.merge_components(components.unionByName(cx.state_components(created)))
    state = VersionedTable(spark, f"{out}/state")
    state.write(cx.state_from_components(components))
    return state.read().select(*STATE_TABLE_COLUMNS)
