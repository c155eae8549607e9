"""Values carried between rows of a key, and how often the detectors read their input for them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from thermowatch.functions.ordered import carry, carry_where, number_segment
from thermowatch.plans import detectors


@pytest.mark.parametrize("forward", [False, True])
def test_carry_where_gives_the_rows_of_carry(spark, forward):
    rows = [(None if k == 2 else k, n, (n * n + k) % 5) for k in range(4) for n in range(0, 60, k + 1)]
    df = spark.createDataFrame(rows, "k int, n int, v int")
    near = F.coalesce(F.col("near"), F.lit(-1))
    args = (df, ["k"], ["n"], F.col("v"), "near", number_segment("n", 7))
    expected = carry(*args, forward=forward).where(near < F.col("v")).collect()
    found = carry_where(*args, keep=near < F.col("v"), forward=forward).collect()
    assert sorted(map(str, found)) == sorted(map(str, expected))
    assert expected


@pytest.mark.parametrize("query", ["rise_alerts", "alert_episodes"])
def test_detectors_read_the_notifications_once(spark, small_dir, capsys, query):
    getattr(detectors, query)(spark, small_dir).explain()
    assert capsys.readouterr().out.count("FileScan") == 1
