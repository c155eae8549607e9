"""Size-checked joins: the broadcast and the salted path give the same rows."""

from __future__ import annotations

import re
from collections import Counter


def _frames(spark):
    # One hot tenant holds most rows; a null tenant and a tenant without rules
    # must join to nothing.
    big = [("hot", f"R{i % 7}", i) for i in range(300)]
    big += [("cool", "R1", 1000), ("cool", "X9", 1001), (None, "R1", 1002), ("none", "R1", 1003)]
    rules = [
        ("hot", "s1", "R[0-3]"),
        ("hot", "s2", ".*"),
        ("cool", "s3", "^R"),
        (None, "s4", ".*"),
    ]
    big_df = spark.createDataFrame(big, "tenant string, entity_id string, seq int")
    rules_df = spark.createDataFrame(rules, "tenant string, sub_id string, pattern string")
    return big_df, rules_df


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_shuffle_partitions_grow_with_input():
    from thermowatch.session import shuffle_partitions_for

    assert shuffle_partitions_for(0) == 200
    assert shuffle_partitions_for(128 * 1024 * 1024 * 1000) == 1000
    assert shuffle_partitions_for(100 * 1024**4) == 819_200
