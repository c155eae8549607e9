"""Subscription rules and routing against reference SQL."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same_rows
from thermowatch.plans import detectors, detectors_sql, routing, routing_sql

CASES = [
    (routing.load_subscriptions, routing_sql.LOAD_SUBSCRIPTIONS_SQL),
    (routing.routed_entities, routing_sql.ROUTED_ENTITIES_SQL),
    (routing.routed_attribute_updates, routing_sql.ROUTED_ATTRIBUTE_UPDATES_SQL),
    (detectors.entity_attributes, routing_sql.ENTITY_ATTRIBUTES_SQL),
    (detectors.heartbeats, detectors_sql.HEARTBEATS_QUERY_SQL),
    (detectors.reading_rejects, detectors_sql.READING_REJECTS_SQL),
    (detectors.tenant_readings, detectors_sql.TENANT_READINGS_SQL),
    (detectors.sensor_downtime, detectors_sql.SENSOR_DOWNTIME_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, medium_dir, query, sql):
    assert assert_same_rows(query(spark, medium_dir), medium_dir, sql) > 0


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_on_odd_tables(spark, query, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert assert_same_rows(query(spark, odd), odd, sql) > 0
