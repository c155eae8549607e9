"""Shards of near equal size, balanced by vector bin packing.

Documents with equal texts form a group, so that copies land together. Groups
are vectors of bytes, words and rows. Going from the largest to the smallest,
each is placed in the shard where the dot product of its vector with the shard's
residual capacity is highest.

Only large groups are placed one by one, and there can't be many of them: each
holds over ``1 / (n_shards * FINE)`` of the bytes, words or rows. The others are
placed in ``BUCKETS`` bundles, by their text's hash. A group that would fill over
``MOST`` of a shard is split by document id. So the Spark driver places a bounded
number of items, whatever the size of the corpus.

A null text counts as an empty one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermowatch.llm.tables import SPACES, saved

BUCKETS = 8192
FINE = 200
MOST = 0.8
#: Added to the bytes of each text: what a stored record takes besides.
RECORD_BYTES = 8
PARTS = ["size", "words", "rows"]


def place(items: np.ndarray, n_shards: int) -> np.ndarray:
    """The shard of each item; columns of ``items`` are shares of all bytes, words and rows."""
    residual = np.full((n_shards, items.shape[1]), 1 / n_shards)
    shard = np.zeros(len(items), int)
    for i in np.argsort(-items.max(axis=1), kind="stable"):
        shard[i] = np.argmax(residual @ items[i])
        residual[shard[i]] -= items[i]
    return shard


def assign(docs: DataFrame, n_shards: int = 24) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row; slots are gapless from 0."""
    text = F.coalesce("text", F.lit(""))
    rows = saved(
        docs.select(
            F.col("doc_id").cast("long"),
            (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
            F.regexp_count(text, F.lit(f"[^{SPACES}]+")).cast("long").alias("words"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("group"),
        ),
        "shards",
    )
    spark = docs.sparkSession
    total = rows.agg(F.sum("size"), F.sum("words"), F.count("*")).first()
    total = np.array([max(1, x or 0) for x in total], float)

    groups = rows.groupBy("group").agg(*_sums())
    share = F.greatest(*[F.col(c) / F.lit(float(t)) for c, t in zip(PARTS, total)])
    large = groups.withColumn("share", share).where(F.col("share") > 1 / (n_shards * FINE)).toPandas()
    # Each split of a group is an item of its own; so many parts number its rows.
    large["splits"] = np.where(
        large["share"] * n_shards > MOST, np.ceil(large["share"] * n_shards / MOST), 1
    ).astype(int)
    large["parts"] = np.ceil(large["rows"] / large["splits"] * BUCKETS / total[2]).astype(int)
    large["item"] = BUCKETS + large["splits"].cumsum() - large["splits"]
    known = spark.createDataFrame(
        [tuple(map(int, r)) for r in large[["group", "item", "splits", "parts"]].to_numpy()],
        "group long, item int, splits int, parts int",
    )
    dealt = F.xxhash64("doc_id")
    rows = (
        rows.join(F.broadcast(known), "group", "left")
        .withColumn("part", F.coalesce(F.pmod(F.shiftright(dealt, 20), F.col("parts")), F.lit(0)).cast("int"))
        .withColumn(
            "item",
            F.coalesce(
                F.col("item") + F.pmod(dealt, F.col("splits")), F.pmod("group", F.lit(BUCKETS))
            ).cast("int"),
        )
        .drop("group", "splits", "parts")
    )

    parts = rows.groupBy("item", "part").agg(*_sums()).toPandas().sort_values(["item", "part"])
    items = parts.groupby("item")[PARTS].sum()
    shards = dict(zip(items.index, place(items.to_numpy(float) / total, n_shards)))
    parts["shard"] = parts["item"].map(shards)
    parts["before"] = parts.groupby("shard")["rows"].cumsum() - parts["rows"]
    placed = spark.createDataFrame(
        [tuple(map(int, r)) for r in parts[["item", "part", "shard", "before"]].to_numpy()],
        "item int, part int, shard int, before long",
    )
    order = Window.partitionBy("item", "part").orderBy("doc_id", "text_crc32")
    return (
        rows.withColumn("number", F.row_number().over(order) - 1)
        .join(F.broadcast(placed), ["item", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("number")).alias("slot"))
    )


def _sums() -> list:
    return [F.sum("size").alias("size"), F.sum("words").alias("words"), F.count("*").alias("rows")]
