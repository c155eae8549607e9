"""The stages one after the other on a small made-up corpus."""

from __future__ import annotations

import os

import corpus_pipeline
from thermowatch.llm.tables import saved


def test_stages_keep_columns_and_clean_documents(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, path), "test")
        assert docs.columns == columns, name
        assert 0.7 * before < docs.count() <= before, name
        before = docs.count()
    name, pack = corpus_pipeline.STAGES[-1]
    assert pack(spark, docs, path).select("doc_id").distinct().count() == before
