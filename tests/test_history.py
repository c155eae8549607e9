"""History summaries against reference SQL and a brute-force count."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_close_rows
from thermowatch.operators import history as hs
from thermowatch.plans import history, history_sql

KEY = hs.KEY + ["resolution", "bucket_start"]
SUMS = ["sum", "sum2"]


def test_history_aggregates_match_reference(spark, medium_dir):
    df = history.history_aggregates(spark, medium_dir)
    n = assert_close_rows(df, medium_dir, history_sql.HISTORY_AGGREGATES_SQL, KEY, SUMS)
    assert n > 0


def test_history_aggregates_on_odd_tables(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    df = history.history_aggregates(spark, odd)
    assert_close_rows(df, odd, history_sql.HISTORY_AGGREGATES_SQL, KEY, SUMS)


def test_numeric_rule_and_buckets(spark):
    rows = [
        ("t", "/p", "R1", "Room", "temperature", dt.datetime(2026, 1, 1, 10, 0, 5), 1, 0, " 20.5 "),
        ("t", "/p", "R1", "Room", "temperature", dt.datetime(2026, 1, 1, 10, 0, 50), 2, 0, "21.5"),
        ("t", "/p", "R1", "Room", "temperature", dt.datetime(2026, 1, 1, 10, 1, 0), 3, 0, "-1e1"),
        ("t", "/p", "R1", "Room", "temperature", dt.datetime(2026, 1, 1, 11, 0, 0), 4, 0, "NaN"),
        ("t", "/p", "R1", "Room", "temperature", dt.datetime(2026, 1, 1, 11, 0, 0), 5, 0, "1.5d"),
        ("t", "/p", "R1", "Room", "temperature", dt.datetime(2026, 1, 1, 11, 0, 0), 6, 0, "1e999"),
        ("t", "/p", "R1", "Room", "temperature", dt.datetime(2026, 1, 1, 11, 0, 0), 7, 0, None),
        ("t", "/p", "R1", "Room", "name", dt.datetime(2026, 1, 1, 11, 0, 0), 8, 0, "hall"),
    ]
    cols = "service string, service_path string, entity_id string, entity_type string, " \
        "attr_name string, ts timestamp, seq bigint, pos int, attr_value string"
    attrs = spark.createDataFrame(rows, cols)
    out = hs.history_aggregates(hs.numeric_samples(attrs))
    got = {
        (r.resolution, r.bucket_start.replace(tzinfo=None)): (r.samples, r.sum, r.sum2, r.min, r.max)
        for r in out.collect()
    }
    ten = dt.datetime(2026, 1, 1, 10, 0)
    assert got == {
        ("minute", ten): (2, 42.0, 20.5**2 + 21.5**2, 20.5, 21.5),
        ("minute", dt.datetime(2026, 1, 1, 10, 1)): (1, -10.0, 100.0, -10.0, -10.0),
        ("hour", ten): (3, 32.0, 20.5**2 + 21.5**2 + 100.0, -10.0, 21.5),
        ("day", dt.datetime(2026, 1, 1)): (3, 32.0, 20.5**2 + 21.5**2 + 100.0, -10.0, 21.5),
    }


def test_rejects_unknown_resolution(spark):
    attrs = spark.createDataFrame([], "service string, service_path string, entity_id string, "
                                  "entity_type string, attr_name string, ts timestamp, seq bigint, "
                                  "pos int, x double")
    with pytest.raises(ValueError):
        hs.history_aggregates(attrs, ("week",))


def test_samples_match_brute_force_count(spark, small_dir):
    """Samples at day resolution add up to the distinct numeric attribute values."""
    df = history.history_aggregates(spark, small_dir).where(F.col("resolution") == "day")
    total = df.agg(F.sum("samples")).first()[0]
    from thermowatch.plans import detectors

    attrs = detectors.entity_attributes(spark, small_dir)
    expected = attrs.where(hs.numeric_value(F.col("attr_value")).isNotNull()).count()
    assert total == expected
