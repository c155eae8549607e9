"""Measure decoding, service-group check and registry resolution against reference SQL."""

from __future__ import annotations

import bisect

import pytest

from tests.oracle import assert_same_rows
from thermowatch.plans import measures, measures_sql

CASES = [
    ("decode_measures", "DECODE_MEASURES_SQL"),
    ("measure_decode_rejects", "MEASURE_DECODE_REJECTS_SQL"),
    ("accepted_measures", "ACCEPTED_MEASURES_SQL"),
    ("unknown_key_measures", "UNKNOWN_KEY_MEASURES_SQL"),
    ("resolved_measure_updates", "RESOLVED_MEASURE_UPDATES_SQL"),
    ("unresolved_measures", "UNRESOLVED_MEASURES_SQL"),
    ("static_attribute_updates", "STATIC_ATTRIBUTE_UPDATES_SQL"),
    ("load_device_registry", "LOAD_DEVICE_REGISTRY_SQL"),
    ("device_attribute_map", "DEVICE_ATTRIBUTE_MAP_SQL"),
]


@pytest.mark.parametrize("query,sql", CASES)
def test_measure_queries_match_reference(spark, medium_dir, query, sql):
    df = getattr(measures, query)(spark, medium_dir)
    assert assert_same_rows(df, medium_dir, getattr(measures_sql, sql)) > 0


@pytest.mark.parametrize("query,sql", CASES)
def test_measure_queries_on_odd_tables(spark, query, sql):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    df = getattr(measures, query)(spark, odd)
    assert assert_same_rows(df, odd, getattr(measures_sql, sql)) > 0


def test_measure_timeouts_equal_a_walk_through_each_tenant(spark, medium_dir):
    rows = measures.resolved_measure_updates(spark, medium_dir).collect()
    device = {(r.service, r.service_path, r.device_id): r.entity_id for r in rows}
    beats = sorted({(r.service, r.service_path, r.ts, r.seq, r.device_id) for r in rows})
    want = set()
    for tenant in {b[:2] for b in beats}:
        own = [b[2:] for b in beats if b[:2] == tenant]
        seconds = [int(b[0].timestamp()) for b in own]
        following = {}
        for k in range(len(own) - 1, -1, -1):
            ts, seq, name = own[k]
            n = following.get(name)
            a = bisect.bisect_left(seconds, seconds[k] + 11)
            if a < len(own) and (n is None or a < n):
                key = (*tenant, name, device[(*tenant, name)])
                want.add((*key, *own[a][:2], "timeout"))
                if n is not None:
                    want.add((*key, *own[n][:2], "recovered"))
            following[name] = k
    found = [tuple(r) for r in measures.measure_timeout_alerts(spark, medium_dir).collect()]
    assert want and len(found) == len(set(found)) and set(found) == want
