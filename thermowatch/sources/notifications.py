"""Entity change notifications: from landed JSON bodies to entity rows.

A notification body is ``{"subscriptionId": s, "data": [entity, ...]}``; an
entity is ``{"id", "type", <attr>: {"type", "value", "metadata"}, ...}``.
Bodies are parsed once with ``from_json`` inside the scan stage. Parsing
can be limited to a few attributes (``attributes=("temperature",)``), which
spares materialising large free-text members for detectors that only need
one value.

Copies of a delivery (same ``seq``) are left in place here; callers drop
them where the rows are narrow, usually inside a shuffle they need anyway.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermowatch.functions.text import (
    is_json_object_text,
    keep_value_text,
    parse_attribute,
    parse_named_attribute,
)

LANDING = ["seq", "ts", "service", "service_path"]

_FULL_ENVELOPE = T.StructType(
    [
        T.StructField("subscriptionId", T.StringType()),
        T.StructField("data", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
    ]
)


def _pruned_envelope(attributes: Sequence[str]) -> T.StructType:
    entity = T.StructType(
        [T.StructField("id", T.StringType()), T.StructField("type", T.StringType())]
        + [T.StructField(a, T.StringType()) for a in attributes]
    )
    return T.StructType(
        [
            T.StructField("subscriptionId", T.StringType()),
            T.StructField("data", T.ArrayType(entity)),
        ]
    )


def parse_notifications(raw: DataFrame, attributes: Sequence[str] | None = None) -> DataFrame:
    """One row per landed notification with its parsed envelope.

    Columns: ``seq, ts, service, service_path, body, subscription_id, data,
    parsed``. ``parsed`` is true when the body is a JSON object with a
    ``data`` array. With ``attributes`` only those members of each entity are
    materialised.
    """
    schema = _FULL_ENVELOPE if attributes is None else _pruned_envelope(attributes)
    # Without attributes there is no value whose text must be kept.
    wanted = attributes is None or len(attributes) > 0
    doc = F.from_json(keep_value_text(F.col("body")) if wanted else F.col("body"), schema)
    # The envelope comes out of a generator, so its fields are plain input
    # columns for later operators: a filter on ``data`` cannot be rewritten
    # into one that parses the body again.
    parsed = raw.select(*LANDING, "body", F.inline(F.array(doc)))
    return parsed.select(
        *LANDING,
        "body",
        F.col("subscriptionId").alias("subscription_id"),
        "data",
        F.col("data").isNotNull().alias("parsed"),
    )


def _attribute_map_full(ent: Column) -> Column:
    members = F.map_filter(
        ent, lambda k, v: (~k.isin("id", "type")) & is_json_object_text(v)
    )
    return F.transform_values(members, parse_named_attribute)


def _attribute_map_pruned(ent: Column, attributes: Sequence[str]) -> Column:
    names = F.array(*[F.lit(a) for a in attributes])
    values = F.array(*[parse_attribute(ent[a]) for a in attributes])
    return F.map_filter(F.map_from_arrays(names, values), lambda k, v: v.isNotNull())


def explode_entities(parsed: DataFrame, attributes: Sequence[str] | None = None) -> DataFrame:
    """One row per entity of each parsed notification; an empty list gives none.

    Columns: ``seq, ts, service, service_path, subscription_id, pos,
    entity_id, entity_type, attrs`` where ``attrs`` maps attribute names to
    ``struct(type, value)`` with values kept as written text. Members that
    are not JSON objects are not attributes.
    """
    def entity(ent: Column) -> Column:
        attrs = (
            _attribute_map_full(ent)
            if attributes is None
            else _attribute_map_pruned(ent, attributes)
        )
        return F.struct(
            ent["id"].alias("entity_id"), ent["type"].alias("entity_type"), attrs.alias("attrs")
        )

    # Each entity's attributes are built once, inside the generator; an
    # unparsed body has no data array and yields no rows.
    rows = parsed.select(
        *LANDING, "subscription_id", F.posexplode(F.transform("data", entity)).alias("pos", "_ent")
    )
    return rows.select(
        *LANDING,
        "subscription_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("_ent.entity_id").alias("entity_id"),
        F.col("_ent.entity_type").alias("entity_type"),
        F.col("_ent.attrs").alias("attrs"),
    )


def entities_from_raw(raw: DataFrame, attributes: Sequence[str] | None = None) -> DataFrame:
    """Parse and explode in one step (copies of a delivery are kept)."""
    return explode_entities(parse_notifications(raw, attributes), attributes)


def parse_texts(raw: DataFrame, attribute: str | None = None) -> DataFrame:
    """One row per landed notification, like ``parse_notifications``, for readers of one value.

    ``data`` holds each entity's ``id`` and, as a struct named like the attribute, the text of its
    ``value``. Both come out of the parse of the envelope, without a second one for the attribute.
    """
    name = "" if attribute is None else f", `{attribute}` struct<value: string>"
    body = F.col("body") if attribute is None else keep_value_text(F.col("body"))
    doc = F.from_json(body, f"data array<struct<id: string{name}>>")
    parsed = raw.select(*LANDING, "body", F.inline(F.array(doc)))
    return parsed.withColumn("parsed", F.col("data").isNotNull())


def attribute_texts(raw: DataFrame, attribute: str | None = None) -> DataFrame:
    """One row per entity with the text of one attribute's value (copies of a delivery are kept).

    Columns: ``seq, ts, service, service_path, pos, entity_id`` and, with ``attribute``, ``raw_text``.
    """
    rows = parse_texts(raw, attribute).select(*LANDING, F.posexplode("data").alias("pos", "_ent"))
    text = [] if attribute is None else [F.col("_ent")[attribute]["value"].alias("raw_text")]
    return rows.select(*LANDING, F.col("pos").cast("int").alias("pos"), F.col("_ent.id").alias("entity_id"), *text)


def quarantined_bodies(parsed: DataFrame) -> DataFrame:
    """Notifications whose body is not a JSON object with a ``data`` array."""
    reason = F.when(F.json_object_keys("body").isNull(), F.lit("not_a_json_object")).otherwise(
        F.lit("no_data_array")
    )
    return parsed.where(~F.col("parsed")).select(*LANDING, "body", reason.alias("reason"))


def attribute_rows(entities: DataFrame) -> DataFrame:
    """Long form of entities: one row per entity attribute."""
    rows = entities.select(
        *LANDING,
        "pos",
        "entity_id",
        "entity_type",
        F.explode("attrs").alias("attr_name", "_attr"),
    )
    return rows.select(
        "seq",
        "ts",
        "service",
        "service_path",
        "pos",
        "entity_id",
        "entity_type",
        "attr_name",
        F.col("_attr.type").alias("attr_type"),
        F.col("_attr.value").alias("attr_value"),
    )
