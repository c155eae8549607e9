"""Readings, rejects and heartbeats derived from entity rows.

A reading is one temperature per entity occurrence: the attribute's text with
surrounding white space removed, parsed as a 32-bit float (the precision the
detectors compare in). Entities that give no usable reading are kept as
rejects with a reason, for quarantine. A heartbeat is any entity occurrence,
whatever its values: every notification is a sign of life of its entities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermowatch.functions.text import strip_ws
from thermowatch.functions.time import epoch_seconds

READING_COLUMNS = [
    "service",
    "service_path",
    "entity_id",
    "ts",
    "seq",
    "pos",
    "raw_value",
    "value",
]


#: Texts that the cast takes for numbers although only program code writes them so: 21.5f, 70d, 0x1p3.
CODE_NUMBER = r"(?i)^[+-]?(0x.*|\.?[0-9].*[fd])$"


def _is_finite(value: Column) -> Column:
    return ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")).cast("float"))


def reading_reason(raw_text: Column) -> Column:
    """Why a value text gives no reading: ``missing``, ``not_numeric``,
    ``not_finite``; null for a usable reading."""
    text = strip_ws(raw_text)
    number = text.try_cast("float")
    return (
        F.when(raw_text.isNull(), F.lit("missing"))
        .when(number.isNull() | text.rlike(CODE_NUMBER), F.lit("not_numeric"))
        .when(~_is_finite(number), F.lit("not_finite"))
    )


def classify_readings(entities: DataFrame, attr: str = "temperature") -> DataFrame:
    """Every entity row with its reading or the reason it has none.

    Columns: ``service, service_path, entity_id, ts, seq, pos, raw_text``
    (the value as received), ``raw_value`` (trimmed), ``value`` (float) and
    ``reason`` (null for a usable reading; else ``missing``, ``not_numeric``
    or ``not_finite``).
    """
    attribute = F.try_element_at(F.col("attrs"), F.lit(attr))
    return classify_texts(entities.withColumn("raw_text", attribute["value"]))


def classify_texts(entities: DataFrame) -> DataFrame:
    """``classify_readings`` for entities whose value text is in column ``raw_text``."""
    raw_text = F.col("raw_text")
    trimmed = strip_ws(raw_text)
    number = trimmed.try_cast("float")
    reason = reading_reason(raw_text)
    return entities.select(
        "service",
        "service_path",
        "entity_id",
        "ts",
        "seq",
        "pos",
        "raw_text",
        trimmed.alias("raw_value"),
        number.alias("value"),
        reason.alias("reason"),
    )


def readings_from_classified(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(*READING_COLUMNS)


def rejects_from_classified(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "service",
        "service_path",
        "entity_id",
        "ts",
        "seq",
        "pos",
        F.col("raw_text").alias("raw_value"),
        "reason",
    )


def extract_readings(entities: DataFrame, attr: str = "temperature") -> DataFrame:
    """Usable readings of one attribute, as float32 values."""
    return readings_from_classified(classify_readings(entities, attr))


def reading_rejects(entities: DataFrame, attr: str = "temperature") -> DataFrame:
    """Entity rows that give no usable reading, with the reason."""
    return rejects_from_classified(classify_readings(entities, attr))


def heartbeats(entities: DataFrame) -> DataFrame:
    """Signs of life: every entity occurrence, with its whole epoch second."""
    return entities.select(
        "service",
        "service_path",
        "entity_id",
        "ts",
        "seq",
        "pos",
        epoch_seconds(F.col("ts")).alias("sec"),
    )


def in_scope(df: DataFrame, service: str, service_path: str) -> DataFrame:
    """Rows of one tenant only (exact comparison)."""
    return df.where((F.col("service") == service) & (F.col("service_path") == service_path))


def classify_notifications(parsed: DataFrame, attr: str = "temperature") -> DataFrame:
    """One pass over parsed notifications: every entity with its reading or
    reject reason, and one row per unreadable body (``pos`` null, ``body``
    kept, reason ``not_a_json_object`` or ``no_data_array``).

    ``parsed`` comes from ``parse_texts`` with the same attribute. Both kinds of
    row come out of a single generator, so the body is parsed once for readings,
    rejects and quarantine.
    """
    unreadable = F.array(F.lit(None).cast(parsed.schema["data"].dataType.elementType))
    rows = parsed.select(
        "seq", "ts", "service", "service_path", "body", "parsed",
        F.posexplode(F.when(F.col("parsed"), F.col("data")).otherwise(unreadable)).alias("pos", "_ent"),
    )
    bad_reason = F.when(F.json_object_keys("body").isNull(), F.lit("not_a_json_object")).otherwise(
        F.lit("no_data_array")
    )
    entities = rows.withColumn("entity_id", F.col("_ent.id")).withColumn("raw_text", F.col("_ent")[attr]["value"])
    trimmed = strip_ws(F.col("raw_text"))
    return entities.select(
        "seq",
        "ts",
        "service",
        "service_path",
        F.when(F.col("parsed"), F.col("pos").cast("int")).alias("pos"),
        "entity_id",
        "raw_text",
        trimmed.alias("raw_value"),
        trimmed.try_cast("float").alias("value"),
        F.when(F.col("parsed"), reading_reason(F.col("raw_text"))).otherwise(bad_reason).alias("reason"),
        F.when(~F.col("parsed"), F.col("body")).alias("body"),
    )
