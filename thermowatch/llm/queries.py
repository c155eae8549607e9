"""Queries of the corpus operators over a folder of tables.

Each takes the session and the folder, applies one operator to the whole table
and returns one row per document (or page, vector, turn) with the digest that
identifies its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.llm import (
    dialogue,
    html_text,
    jaccard,
    language,
    lexical,
    packing,
    phrases,
    pieces,
    pii,
    quality,
    shards,
    topk,
    warc,
)
from thermowatch.llm.tables import read_table


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    measured = quality.measure_text(read_table(spark, tables_dir, "documents"))
    measured = measured.select(F.col("row.doc_id").alias("doc_id"), *measured.columns[1:])
    return quality.judge_quality(measured).select(
        "doc_id", *quality.MEASURES, "base_failed", "kept", "p_good"
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return packing.pack(packing.token_pieces(read_table(spark, tables_dir, "documents")))


def sentence_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of what they decode to."""
    return pieces.encode_digests(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every 20th vector id."""
    vectors = topk.scaled(read_table(spark, tables_dir, "embeddings"))
    return topk.search(vectors, F.col("vec_id") % 20 == 0, k=20)


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with near equal bytes in each of 24 shards."""
    placed = shards.assign(read_table(spark, tables_dir, "documents"), n_shards=24)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def rotated_dialogues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation from the view of each participant, turn by turn."""
    return dialogue.rotate(read_table(spark, tables_dir, "conversations"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    docs = docs.select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out")
    )
    model = language.learn(docs.where("not held_out"))
    return language.identify(docs.drop("lang"), model).drop("text")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard.similar_groups(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract(read_table(spark, tables_dir, "pages"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return pii.find(read_table(spark, tables_dir, "documents"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best documents for every benchmark item, ranked by the words they share."""
    return lexical.search(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=50
    )


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words attract each other most."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"), least=100, longest=5, top=2000)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as a record of the web archives written from all of them."""
    records = warc.archived(read_table(spark, tables_dir, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
