"""Aggregated history: statistics per entity attribute and time bucket.

Beside the raw history of every notified value, the history service keeps
per-bucket summaries of numeric attributes so that charts over long periods
need not read every sample. For each entity attribute and each bucket of a
resolution (minute, hour, day, in UTC), a summary holds the number of
samples, their sum, the sum of their squares (for mean and variance), the
minimum and the maximum.

A value counts as numeric when its text, with surrounding white space
removed, is a decimal number (optional sign, digits with an optional
fraction, optional exponent) whose double value is finite. Other values
(text, booleans, objects) are kept in the raw history only.

The statistics are algebraic, so Spark combines them map-side before the one
shuffle: a sensor that sends a large share of all samples adds at most one
partial row per map task and bucket to any reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermowatch.functions.text import strip_ws

# Bucket lengths in seconds of the resolutions the history service keeps.
RESOLUTION_SECONDS = {"minute": 60, "hour": 3600, "day": 86400}

DEFAULT_RESOLUTIONS = ("minute", "hour", "day")

# A decimal number: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

KEY = ["service", "service_path", "entity_id", "entity_type", "attr_name"]

AGGREGATE_COLUMNS = KEY + [
    "resolution",
    "bucket_start",
    "samples",
    "sum",
    "sum2",
    "min",
    "max",
]


def numeric_value(text: Column) -> Column:
    """The double value of a decimal-number text, else null (NaN and infinity too)."""
    trimmed = strip_ws(text)
    number = F.when(trimmed.rlike(DECIMAL_NUMBER), trimmed.try_cast("double"))
    finite = ~F.isnan(number) & (F.abs(number) != F.lit(float("inf")))
    return F.when(finite, number)


def numeric_samples(attributes: DataFrame) -> DataFrame:
    """Attribute rows that carry a numeric value, narrowed to what summaries need.

    ``attributes`` is the long form of entities (one row per attribute, with
    ``attr_value`` as text). Columns: the key, ``ts``, ``seq``, ``pos`` and
    ``x`` (double).
    """
    rows = attributes.select(*KEY, "ts", "seq", "pos", numeric_value(F.col("attr_value")).alias("x"))
    return rows.where(F.col("x").isNotNull())


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the UTC bucket of ``seconds`` length that holds ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(seconds)) * F.lit(seconds))


def history_aggregates(
    samples: DataFrame, resolutions: Sequence[str] = DEFAULT_RESOLUTIONS
) -> DataFrame:
    """Per entity attribute, resolution and bucket: samples, sum, sum2, min, max.

    ``samples`` holds one row per distinct sample (see ``numeric_samples``).
    Every sample is tagged with its bucket at each resolution by a narrow
    generator, and one aggregation computes all resolutions at once.
    """
    unknown = [r for r in resolutions if r not in RESOLUTION_SECONDS]
    if unknown:
        raise ValueError(f"unknown resolutions: {unknown}")
    tags = F.array(
        *[
            F.struct(
                F.lit(r).alias("resolution"),
                bucket_start(F.col("ts"), RESOLUTION_SECONDS[r]).alias("bucket_start"),
            )
            for r in resolutions
        ]
    )
    tagged = samples.select(*KEY, "x", F.inline(tags))
    return tagged.groupBy(*KEY, "resolution", "bucket_start").agg(
        F.count("*").alias("samples"),
        F.sum("x").alias("sum"),
        F.sum(F.col("x") * F.col("x")).alias("sum2"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    ).select(*AGGREGATE_COLUMNS)
