"""Shards are gapless, near equal, and keep copies together."""

from __future__ import annotations

import random
import zlib

from thermowatch.llm import shards


def test_balance_slots_and_copies(spark):
    rng = random.Random(6)
    texts = ["x" * int(rng.paretovariate(1.5) * 50) + str(i) for i in range(6000)]
    texts += ["é copied text"] * 100 + [None, ""] + ["held by a third of the rows " * 8] * 3000
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    placed = shards.assign(docs, n_shards=8).toPandas().sort_values("doc_id", ignore_index=True)
    assert len(placed) == len(texts)
    data = [(t or "").encode() for t in texts]
    assert placed["size"].tolist() == [len(d) + 8 for d in data]
    assert placed["text_crc32"].tolist() == [zlib.crc32(d) for d in data]
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.02 * sizes.mean() and sizes.min() > 0.98 * sizes.mean()
    for _, own in placed.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    assert placed["shard"][6000:6100].nunique() == 1


def test_no_documents(spark):
    assert shards.assign(spark.createDataFrame([], "doc_id long, text string")).count() == 0
