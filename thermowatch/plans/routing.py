"""Subscription queries: the rule table and routed deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermowatch.operators import routing as rt
from thermowatch.plans import inputs
from thermowatch.sources import subscriptions as sb
from thermowatch.sources.tables import read_table


def load_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscription documents flattened into a rule table."""
    return sb.load_subscriptions(read_table(spark, tables_dir, "subscription_docs"))


def routed_with_attrs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed entities with their full attribute map and the subscription's list."""
    entities = inputs.distinct_entities(spark, tables_dir)
    return rt.route_subscriptions(entities, load_subscriptions(spark, tables_dir))


def routed_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each notified entity per matching subscription of its tenant."""
    return routed_with_attrs(spark, tables_dir).select(
        "seq", "pos", "ts", "service", "service_path", "entity_id", "sub_id", "url"
    )


def routed_attribute_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per routed entity, the attributes its subscription delivers."""
    return rt.routed_attribute_rows(routed_with_attrs(spark, tables_dir))
