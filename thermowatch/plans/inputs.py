"""Shared inputs of the queries: landed tables turned into canonical frames.

Copies of a delivery (rows with the same ``seq``) are dropped once the rows
are narrow: after parsing and projection, not on the raw bodies, so the
shuffle that removes them does not carry multi-kilobyte JSON text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from thermowatch.functions.ordered import drop_copies
from thermowatch.operators import readings as rd
from thermowatch.session import new_run_dir
from thermowatch.sources import notifications as nt
from thermowatch.sources.tables import read_table

TEMPERATURE = ("temperature",)


def notification_entities(
    spark: SparkSession, tables_dir: str, attributes: Sequence[str] | None = None
) -> DataFrame:
    """Entity rows of every landed notification, copies included."""
    return nt.entities_from_raw(read_table(spark, tables_dir, "notifications"), attributes)


def distinct_entities(
    spark: SparkSession, tables_dir: str, attributes: Sequence[str] | None = None
) -> DataFrame:
    """Entity rows with repeated deliveries dropped (one row per seq and pos)."""
    return drop_copies(notification_entities(spark, tables_dir, attributes), ["seq", "pos"])


def classified_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature readings and rejects of every entity occurrence, copies included."""
    raw = read_table(spark, tables_dir, "notifications")
    return rd.classify_texts(nt.attribute_texts(raw, *TEMPERATURE))


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct usable temperature readings."""
    return drop_copies(
        rd.readings_from_classified(classified_readings(spark, tables_dir)), ["seq", "pos"]
    )


def readings_with_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable readings with repeated deliveries still in, for detectors that they don't matter to."""
    return rd.readings_from_classified(classified_readings(spark, tables_dir))


def heartbeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct heartbeats (entity occurrences of parsed notifications)."""
    return drop_copies(heartbeats_with_copies(spark, tables_dir), ["seq", "pos"])


def heartbeats_with_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heartbeats with repeated deliveries still in, for detectors that they don't matter to."""
    return rd.heartbeats(nt.attribute_texts(read_table(spark, tables_dir, "notifications")))


def parsed_once(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Heartbeats and usable readings, for queries that run several detectors.

    Repeated deliveries are still in, since they don't matter to detectors. Each detector reads its input more than once. The parsed rows are therefore written to
    the shared scratch folder first, and no body is parsed again. Without such a folder
    each read parses the bodies.
    """
    entities = computed_once(classified_readings(spark, tables_dir).drop("raw_text"), "entities")
    if entities is None:
        return heartbeats_with_copies(spark, tables_dir), readings_with_copies(spark, tables_dir)
    return rd.heartbeats(entities), rd.readings_from_classified(entities)


def computed_once(rows: DataFrame, name: str) -> DataFrame | None:
    """``rows`` read back from the shared scratch folder, for operators that read them repeatedly.

    None if there is no such folder.
    """
    try:
        path = new_run_dir(rows.sparkSession, name)
    except RuntimeError:
        return None
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
