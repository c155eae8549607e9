"""Delivery of device readings and rebuilt notifications, each against a plain replay."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import pytest

from tests.oracle import assert_same_rows, duckdb_rows
from thermowatch.operators import delivery
from thermowatch.plans import context_sql, measures, measures_sql, routing_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivery_check_matches_reference(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    found = measures.measure_delivery_check(spark, tables)
    assert assert_same_rows(found, tables, measures_sql.MEASURE_DELIVERY_CHECK_SQL) > 0


def test_confirmation_by_value_and_time(spark):
    rng = random.Random(9)
    start = dt.datetime(2026, 3, 2, 11, 59)
    at = lambda s: start + dt.timedelta(seconds=s)
    measured = [("R1", rng.randint(0, 400) / 2, rng.choice([0.0, 1.5, 2.0])) for _ in range(300)]
    notified = [("R1", rng.randint(0, 600) / 2, rng.choice([-0.0, 1.5, 7.0])) for _ in range(20)]
    # Exactly a minute later across the full hour, a moment later than that, and another sensor.
    measured += [("R2", 30, 5.0), ("R3", 30, 5.0), ("R4", 30, 5.0)]
    notified += [("R2", 90, 5.0), ("R3", 90.000001, 5.0), ("R5", 30, 5.0)]
    schema = "service string, service_path string, entity_id string, ts timestamp, value float"
    left, right = (spark.createDataFrame([("s", "/", e, at(t), v) for e, t, v in x], schema) for x in (measured, notified))
    found = {(r.entity_id, r.hour.hour): r for r in delivery.hourly_delivery(delivery.confirm_measures(left, right)).collect()}
    for (entity, hour), r in found.items():
        own = [(t, v) for e, t, v in measured if e == entity and at(t).hour == hour]
        confirmed = sum(any(e == entity and v == w and t <= u <= t + 60 for e, u, w in notified) for t, v in own)
        told = sum(e == entity and at(t).hour == hour for e, t, _ in notified)
        assert (r.n_measured, r.n_notified, r.n_confirmed) == (len(own), told, confirmed)
    assert sum(r.n_measured for r in found.values()) == len(measured)
    assert found[("R2", 11)].n_confirmed == 1 and found[("R3", 11)].n_confirmed == 0


def _rows(tables: str, sql: str) -> list[dict]:
    columns, rows = duckdb_rows(tables, sql)
    return [dict(zip(columns, r)) for r in rows]


def replay(tables: str) -> dict[tuple, dict]:
    """Every owed notification, by applying all writes one after the other."""
    writes: dict[tuple, tuple[tuple, dict]] = {}

    def note(rank: int, r: dict) -> None:
        entity = (r["service"], r["service_path"], r["entity_id"])
        attrs = writes.setdefault((r["ts"], rank, r["seq"]), (entity, {}))[1]
        attrs[r["attr_name"]] = (r.get("attr_type"), r["attr_value"])

    for r in _rows(tables, context_sql.CREATED_ENTITIES_SQL):
        note(0, r)
    for r in _rows(tables, measures_sql.STATIC_ATTRIBUTE_UPDATES_SQL):
        note(1, r)
    for r in sorted(_rows(tables, measures_sql.RESOLVED_MEASURE_UPDATES_SQL), key=lambda r: r["pos"]):
        note(1, r)
    for r in _rows(tables, "SELECT DISTINCT * FROM attr_changes WHERE attr_value IS NOT NULL"):
        note(2, r)
    subscriptions = _rows(tables, routing_sql.LOAD_SUBSCRIPTIONS_SQL)
    states: dict[tuple, dict] = {}
    owed = {}
    for (ts, rank, seq), (entity, attrs) in sorted(writes.items()):
        state = states.setdefault(entity, {})
        if rank == 2:
            name, (_, value) = next(iter(attrs.items()))
            if name not in state:
                continue
            attrs = {name: (state[name][0], value)}
        state |= attrs
        for s in subscriptions:
            same = (s["service"], s["service_path"]) == entity[:2]
            if same and any(re.search(p, entity[2]) for p in s["id_patterns"]):
                kept = {k: v for k, v in state.items() if s["attrs"] is None or k in s["attrs"]}
                if kept:
                    owed[(("create", "measure", "change")[rank], seq, s["sub_id"])] = (ts, *entity, kept)
    return owed


def test_each_log_is_decoded_once(spark, small_dir):
    for query in (measures.measure_timeout_alerts, measures.measure_delivery_check):
        assert not any("measure_log" in f for f in query(spark, small_dir).inputFiles())


def test_requests_are_not_decoded_again_by_filters(spark, small_dir, capsys):
    measures.resolved_measure_updates(spark, small_dir).explain()
    assert capsys.readouterr().out.count("QUERY,i,") == 1
