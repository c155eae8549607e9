"""Declared schemas and readers for the landed tables.

Every table is read with a declared schema (no inference). Each table lives
at ``<tables_dir>/<name>.parquet``; the readers take the folder as an
argument. Streams read the same layout with ``readStream``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TENANT = ["service", "service_path"]

_ATTR_ALIAS = T.StructType(
    [
        T.StructField("object_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)
_STATIC_ATTR = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def _landed(*fields: T.StructField) -> T.StructType:
    return T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("service", T.StringType()),
            T.StructField("service_path", T.StringType()),
            *fields,
        ]
    )


SCHEMAS: dict[str, T.StructType] = {
    "notifications": _landed(T.StructField("body", T.StringType())),
    "measure_log": _landed(
        T.StructField("url", T.StringType()), T.StructField("payload", T.StringType())
    ),
    "attr_changes": _landed(
        T.StructField("entity_id", T.StringType()),
        T.StructField("attr_name", T.StringType()),
        T.StructField("attr_value", T.StringType()),
    ),
    "entity_creates": _landed(T.StructField("body", T.StringType())),
    "device_registrations": T.StructType(
        [
            T.StructField("reg_seq", T.LongType()),
            T.StructField("registered_at", T.TimestampType()),
            T.StructField("service", T.StringType()),
            T.StructField("service_path", T.StringType()),
            T.StructField("device_id", T.StringType()),
            T.StructField("entity_id", T.StringType()),
            T.StructField("entity_type", T.StringType()),
            T.StructField("timezone", T.StringType()),
            T.StructField("attributes", T.ArrayType(_ATTR_ALIAS)),
            T.StructField("static_attributes", T.ArrayType(_STATIC_ATTR)),
        ]
    ),
    "service_groups": T.StructType(
        [
            T.StructField("apikey", T.StringType()),
            T.StructField("service", T.StringType()),
            T.StructField("service_path", T.StringType()),
            T.StructField("resource", T.StringType()),
            T.StructField("entity_type", T.StringType()),
            T.StructField("cbroker", T.StringType()),
            T.StructField("created_at", T.TimestampType()),
        ]
    ),
    "subscription_docs": T.StructType(
        [
            T.StructField("sub_id", T.StringType()),
            T.StructField("service", T.StringType()),
            T.StructField("service_path", T.StringType()),
            T.StructField("created_at", T.TimestampType()),
            T.StructField("body", T.StringType()),
        ]
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_table_stream(
    spark: SparkSession,
    path: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a folder of landed Parquet files of one table as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
