"""The corpus pipeline: raw documents in, packed training sequences out.

Each stage takes all rows that the stage before it kept. ``run`` writes what a
stage returns to the shared scratch folder and gives it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermowatch.llm import jaccard, language, packing, pii, quality
from thermowatch.llm.tables import read_table, saved


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents written mainly in one of the languages that the labelled ones have."""
    return language.keep_identified(docs)


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules judge good."""
    return quality.keep_good(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose sets of five-word shingles are 80 % alike."""
    return jaccard.keep_one_of_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return pii.masked(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return packing.pack(packing.token_pieces(docs))


STAGES = [
    ("languages", keep_known_languages),
    ("quality", keep_good_text),
    ("near copies", keep_one_copy),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
