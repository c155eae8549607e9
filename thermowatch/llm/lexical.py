"""Ranked lexical search that scans the documents, without an index of them.

All terms of the items go into one Aho-Corasick automaton. Each term stands
between two spaces there, and so does each term of a document, so that only whole terms
match. One pass over the texts gives the length of every document and how often
it holds each term of an item. When the counts over all documents are known, a second
pass over these short rows scores them, and each task keeps the best of every item.

Items are worked on in blocks of bounded size, so the automaton always fits in a task.

A null text, or one without terms, has no score. Every row of ``docs`` counts as a
document, repeated ones too; equal scores are ranked by doc_id. One without a doc_id
counts in the statistics but is never found. Rows of ``items`` with the same
item_id are one item with the terms of all. Without documents or items there are no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermowatch.llm.chunks import slices
from thermowatch.llm.tables import saved

#: Everything but digits, letters and characters beyond ASCII.
BETWEEN_TERMS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Text of the items in one automaton. An item is never split.
BLOCK_BYTES = 16 << 20
#: Scores held at once in a task: documents times items.
CELLS = 1 << 20


def spaced_terms(texts: pa.Array) -> pa.Array:
    """Lower-case terms of each text, one space before, between and after them."""
    plain = pc.replace_substring_regex(pc.ascii_lower(texts), BETWEEN_TERMS, " ")
    return pc.binary_join_element_wise("", pc.ascii_trim(plain, " "), "", " ")


def _automaton(terms: list[str]):
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for k, term in enumerate(terms):
        automaton.add_word(f" {term} ", k)
    automaton.make_automaton()
    return automaton


def scan(docs: DataFrame, terms: list[str]) -> DataFrame:
    """Per document with a term: doc_id, n terms in all, and which of ``terms`` it holds how often.

    Each task adds one row without ``n``: ``held`` is then the number of its documents that hold
    each term, ``often`` the number of its documents and of their terms.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(_automaton(terms))
    names = ["doc_id", "n", "held", "often"]

    def lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values, pa.int64()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, totals, find = np.zeros(len(terms), np.int64), np.zeros(2, np.int64), automaton.value.iter
        for part in (p for batch in batches for p in slices(batch, "text")):
            texts = spaced_terms(part["text"])
            n = np.where(pc.equal(texts, "  "), 0, np.asarray(pc.count_substring(texts, " ")) - 1)
            found: list[int] = []
            ends = []
            for text in texts.to_pylist():
                found.extend([k for _, k in find(text)])
                ends.append(len(found))
            doc = np.repeat(np.arange(len(part)), np.diff(ends, prepend=0))
            cells, often = np.unique(doc * len(terms) + np.array(found, np.int64), return_counts=True)
            doc, term = np.divmod(cells, max(1, len(terms)))
            holding += np.bincount(term, minlength=len(terms))
            totals += [np.count_nonzero(n), n.sum()]
            ends = np.cumsum(np.bincount(doc, minlength=len(part)))
            rows = pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(n, pa.int64()), lists(term, ends), lists(often, ends)], names=names
            )
            yield rows.filter(pa.array(n > 0))
        counts = [pa.array([x], pa.list_(pa.int64())) for x in (holding, totals)]
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), *counts], names=names)

    texts = docs.select(F.col("doc_id").cast("long"), "text").where(F.col("text").isNotNull())
    return texts.mapInArrow(run, "doc_id long, n long, held array<long>, often array<long>")


def _summed(rows: DataFrame, column: str, size: int) -> list[int]:
    """Sum of the arrays of a column, place by place."""
    sums = rows.select(F.posexplode(column)).groupBy("pos").agg(F.sum("col").alias("n")).toPandas()
    return sums.set_index("pos")["n"].reindex(range(size), fill_value=0).tolist()


class _Best:
    """The ``k`` highest scores of each item so far."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.held = np.zeros((3, 0), np.int64)

    def add(self, doc: np.ndarray, item: np.ndarray, score: np.ndarray) -> None:
        item, negative, doc = np.concatenate([self.held, [item, -score, doc]], axis=1)
        order = np.lexsort((doc, negative, item))
        item = item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        kept = order[rank < self.k]
        self.held = np.stack([item[rank < self.k], negative[kept], doc[kept]])
        last = rank == self.k - 1
        self.least[item[last]] = -negative[order[last]]


def _top_of_block(docs: DataFrame, items: dict, k: int) -> DataFrame:
    """item_id, doc_id and score: for each item the best ``k`` of every task."""
    terms = sorted({t for own in items.values() for t in own})
    place = {t: i for i, t in enumerate(terms)}
    scanned = saved(scan(docs, terms), "scanned")
    counts = scanned.where("n is null")
    df, (n_docs, n_terms) = _summed(counts, "held", len(terms)), _summed(counts, "often", 2)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df], np.int64)
    # The items of each term, one after the other.
    pairs = sorted((place[t], i) for i, own in enumerate(items.values()) for t in own)
    of_term, owner = np.array(pairs, np.int64).reshape(-1, 2).T
    begins = np.searchsorted(of_term, np.arange(len(terms) + 1))
    ids = pa.array(list(items), pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(items), k)
        step = max(1, CELLS // len(items))
        for part in (b.slice(at, step) for b in batches for at in range(0, len(b), step)):
            length = np.array([50 + 50 * n * n_docs // n_terms for n in part["n"].to_pylist()], np.int64)
            doc = np.repeat(np.arange(len(part)), np.asarray(pc.list_value_length(part["held"])))
            term, tf = np.asarray(part["held"].flatten()), np.asarray(part["often"].flatten())
            gain = weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 20 * length[doc]))
            each = begins[term + 1] - begins[term]
            at = np.repeat(begins[term] - (np.cumsum(each) - each), each) + np.arange(each.sum())
            scores = np.zeros(len(part) * len(items), np.int64)
            np.add.at(scores, np.repeat(doc, each) * len(items) + owner[at], np.repeat(gain, each))
            scores = scores.reshape(len(part), len(items))
            doc, item = np.nonzero(scores >= best.least)
            if len(doc):
                best.add(np.asarray(part["doc_id"])[doc], item, scores[doc, item])
        item, negative, doc = best.held
        columns = [ids.take(pa.array(item)), pa.array(doc), pa.array(-negative)]
        yield pa.RecordBatch.from_arrays(columns, names=["item_id", "doc_id", "score"])

    return scanned.where("n is not null and doc_id is not null").mapInArrow(run, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` best documents of each item.

    ``docs`` has doc_id and text, ``items`` item_id and text. The score sums, over
    the terms of the item, the term's weight (rarer is higher) times a share that grows
    with its occurrences and shrinks with the length of the document.
    """
    asked = items.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(n_blocks))
    found = []
    for b in range(n_blocks):
        own: dict[int, set[str]] = {}
        rows = asked.where(block == b).toPandas() if size else pd.DataFrame({"item_id": [], "text": []})
        for item, text in zip(rows["item_id"], spaced_terms(pa.array(rows["text"], pa.string())).to_pylist()):
            own.setdefault(int(item), set()).update(filter(None, text.split(" ")))
        if own := {i: terms for i, terms in sorted(own.items()) if terms}:
            found.append(_top_of_block(docs, own, k))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
