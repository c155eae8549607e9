"""Device registry dimensions built from registration requests.

A device may be registered more than once; the registration with the
smallest ``reg_seq`` per tenant and device id holds, even when a later one
names another entity. The holding registration gives the device dimension,
its alias map (wire object id to attribute name and type; the first alias
of an object id holds) and its constant attributes (the first of a name
holds). Later registrations are reported as conflicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TENANT = ["service", "service_path"]
DEVICE = [*TENANT, "device_id"]
REGISTRATION_FIELDS = [
    "reg_seq",
    "registered_at",
    "entity_id",
    "entity_type",
    "timezone",
    "attributes",
    "static_attributes",
]


def _first_by_field(arr: Column, field: str) -> Column:
    """Elements of ``arr`` whose ``field`` value does not occur earlier."""
    return F.filter(
        arr,
        lambda x, i: x[field].isNotNull()
        & ~F.exists(F.slice(arr, 1, i), lambda y: y[field] == x[field]),
    )


def holding_registrations(registrations: DataFrame) -> DataFrame:
    """One row per tenant and device: its first registration."""
    first = registrations.groupBy(*DEVICE).agg(
        F.min_by(F.struct(*REGISTRATION_FIELDS), F.col("reg_seq")).alias("r")
    )
    return first.select(*DEVICE, *[F.col(f"r.{c}").alias(c) for c in REGISTRATION_FIELDS])


def device_table(holding: DataFrame) -> DataFrame:
    """The device dimension with alias and constant-attribute counts."""
    return holding.select(
        *DEVICE,
        "reg_seq",
        "entity_id",
        "entity_type",
        "timezone",
        F.coalesce(F.size("attributes"), F.lit(0)).cast("int").alias("n_attributes"),
        F.when(F.col("static_attributes").isNull(), F.lit(0))
        .otherwise(F.size("static_attributes"))
        .cast("int")
        .alias("n_static"),
    )


def device_attribute_map(holding: DataFrame) -> DataFrame:
    """Long form of each holding registration's aliases (first per object id)."""
    rows = holding.select(
        *DEVICE, F.explode(_first_by_field(F.col("attributes"), "object_id")).alias("a")
    )
    return rows.select(
        *DEVICE,
        F.col("a.object_id").alias("object_id"),
        F.col("a.name").alias("attr_name"),
        F.col("a.type").alias("attr_type"),
    )


def device_dimension(holding: DataFrame) -> DataFrame:
    """Devices for measure resolution: one row per device with an alias map.

    Columns: ``service, service_path, device_id, entity_id, entity_type,
    aliases`` (``map<object_id, struct(attr_name, attr_type)>``) and
    ``statics`` (constant attributes, first per name).
    """
    aliases = _first_by_field(F.col("attributes"), "object_id")
    alias_map = F.map_from_arrays(
        F.transform(aliases, lambda a: a["object_id"]),
        F.transform(
            aliases, lambda a: F.struct(a["name"].alias("attr_name"), a["type"].alias("attr_type"))
        ),
    )
    statics = _first_by_field(F.coalesce(F.col("static_attributes"), F.array()), "name")
    return holding.select(
        *DEVICE,
        "entity_id",
        "entity_type",
        alias_map.alias("aliases"),
        statics.alias("statics"),
    )


def registration_conflicts(registrations: DataFrame, holding: DataFrame) -> DataFrame:
    """Registrations that do not hold because the device was registered before."""
    kept = holding.select(*DEVICE, F.col("reg_seq").alias("holding_reg_seq"))
    joined = registrations.join(kept, DEVICE, "inner")
    return joined.where(F.col("reg_seq") != F.col("holding_reg_seq")).select(
        "reg_seq",
        "registered_at",
        *DEVICE,
        "entity_id",
        "entity_type",
        "holding_reg_seq",
    )
