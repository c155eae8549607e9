"""Exact search against a full product."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from thermowatch.llm import topk


def test_equals_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATE_BLOCK", 100)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 7)
    rng = random.Random(4)
    vectors = {i: [rng.gauss(i % 3, 0.3) for _ in range(6)] for i in range(400)}
    vectors |= {i: vectors[3] for i in range(400, 460)}  # ties
    odd = [(1000, None), (1020, [1.0, None] * 3), (1040, [math.nan] * 6), (1060, [math.inf] * 6)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    found = topk.search(topk.scaled(table), F.col("vec_id") % 20 == 0, k=20).collect()
    whole = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()}
    want = []
    for q in range(0, 460, 20):
        scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q]
        want += [(q, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:20])]
    assert sorted(tuple(r) for r in found) == want


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    three = spark.createDataFrame([(i, [1.0, i / 7]) for i in (0, 1, 2)], schema)
    query = F.col("vec_id") % 20 == 0
    assert [r.vec_id for r in topk.search(topk.scaled(three), query).orderBy("rank").collect()] == [1, 2]
    assert topk.search(topk.scaled(three.limit(0)), query).count() == 0
    assert topk.search(topk.scaled(three.limit(1)), query).count() == 0


def test_repeated_rows_count_once(spark):
    rows = [(i, [1.0, i / 7]) for i in range(60)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    more = table.union(table.where("vec_id in (20, 40, 59)"))
    query = F.col("vec_id") % 20 == 0
    once, found = (sorted(map(tuple, topk.search(topk.scaled(t), query).collect())) for t in (table, more))
    assert found == once and len(found) == 60
