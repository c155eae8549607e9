"""Phrases of a corpus whose words stand together more often than chance would have it.

Occurrences are counted level by level: words, pairs, and so on up to the longest
phrase. A phrase can only be frequent if both phrases that are one word shorter are,
so a level looks only at places where a bitmap of the level before lets both through.

Within a task, words are numbered by how common they are. Pairs of common words then
lie close together, in tiles of the table of all pairs that are counted by direct
address; the rest is sorted and counted as coordinates. For longer phrases the frequent
pairs are numbered anew in the same way and meet the next word. Spark adds up
what the tasks have counted.

Words are cut at spaces and tabs, pieces at ``. , ; : ! ?`` and line ends; no phrase crosses a
piece. Only A-Z are lower-cased. Each language is counted on its own; a null one is
``und``. A null or empty text has no words. Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermowatch.llm.bitmaps import bitmap_of, bits_for, passes
from thermowatch.llm.chunks import slices
from thermowatch.llm.tables import saved

PIECE_ENDS = "[.,;:!?\n-\r]+"
#: Text that is counted at once in a task.
BLOCK_BYTES = 10 << 20
#: Tiles counted by direct address: first and last number of the left and of the right word.
TILES = [(0, 2048, 0, 2048), (0, 128, 2048, 34816), (2048, 34816, 0, 128)]
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: The best of a language are first sought in this many groups.
GROUPS = 64


def _mixed(hashes: np.ndarray, more: np.ndarray) -> np.ndarray:
    x = (hashes ^ (hashes >> np.uint64(31))) * FACTOR + more
    return x ^ (x >> np.uint64(29))


def _hashed(words: pa.Array) -> np.ndarray:
    values = words.to_numpy(zero_copy_only=False).astype(object)
    return pd.util.hash_array(values, categorize=False) if len(values) else np.zeros(0, np.uint64)


def by_frequency(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """New numbers for ``codes``, the most common one first, and the old code of each number."""
    order = np.argsort(-np.bincount(codes), kind="stable")
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    return rank[codes], order


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of numbers at equal places, and how often each occurs."""
    found = []
    for a, b, c, d in TILES:
        inside = (left >= a) & (left < b) & (right >= c) & (right < d)
        if 8 * np.count_nonzero(inside) < (b - a) * (d - c):
            continue  # too sparse for a table
        places = (left[inside] - a).astype(np.int64) * (d - c) + right[inside] - c
        counts = np.bincount(places, minlength=(b - a) * (d - c))
        cells = np.flatnonzero(counts)
        found.append((cells // (d - c) + a, cells % (d - c) + c, counts[cells]))
        left, right = left[~inside], right[~inside]
    width = int(right.max()) + 1 if len(right) else 1
    cells, counts = np.unique(left.astype(np.int64) * width + right, return_counts=True)
    found.append((cells // width, cells % width, counts))
    return tuple(np.concatenate(x) for x in zip(*found))


def _coded(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, the number of each word of all texts in a row, and where texts begin and end.

    The end of a piece is written as a word of its own, ".".
    """
    marked = pc.replace_substring_regex(pc.ascii_lower(texts), PIECE_ENDS, " . ")
    cut = pc.ascii_split_whitespace(pc.binary_join_element_wise(marked, ".", " "))
    coded = cut.flatten().dictionary_encode()
    return coded.dictionary, np.asarray(coded.indices), np.asarray(cut.offsets)


def _places(
    words: pa.Array, codes: np.ndarray, langs: pa.Array, lang: np.ndarray, size: int, frequent: np.ndarray | None
) -> np.ndarray:
    """Where a phrase of ``size`` words begins whose shorter phrases may both be frequent."""
    word = ~np.asarray(pc.is_in(words, pa.array(["", "."])))[codes]
    if size == 1:
        return np.flatnonzero(word)
    hashes, each = _hashed(langs)[lang], _hashed(words)
    n = max(0, len(codes) - size + 2)
    whole, hashes = np.ones(n, bool), hashes[:n]
    for k in range(size - 1):
        whole &= word[k : k + n]
        hashes = _mixed(hashes, each[codes[k : k + n]])
    whole[whole] = passes(frequent, hashes[whole])
    return np.flatnonzero(whole[:-1] & whole[1:])


def count_block(texts: pa.Array, langs: pa.Array, size: int, frequent: np.ndarray | None) -> list[pa.Array]:
    """Columns lang, phrase and n: how often each phrase of ``size`` words occurs.

    ``frequent`` is the bitmap of the phrases that are one word shorter.
    """
    vocabulary, codes, ends = _coded(texts)
    spoken = langs.dictionary_encode()
    lang = np.repeat(np.asarray(spoken.indices), np.diff(ends))
    at = _places(vocabulary, codes, spoken.dictionary, lang, size, frequent)
    if not len(at):
        return [pa.array([], pa.string()), pa.array([], pa.string()), pa.array([], pa.int64())]
    codes, of_rank = by_frequency(codes)
    left, first = lang[at], np.zeros(len(spoken.dictionary), np.int64)
    first[left] = at
    for k in range(size - 1):
        # Number the phrases so far by how common they are, and note a place of each.
        numbers, _ = pd.factorize(left.astype(np.int64) * len(of_rank) + codes[at + k])
        left, _ = by_frequency(numbers)
        first = np.empty(int(left.max()) + 1, np.int64)
        first[left] = at
    left, last, counts = count_pairs(left, codes[at + size - 1])
    begin = first[left]
    words = [vocabulary.take(pa.array(of_rank[codes[begin + k]])) for k in range(size - 1)]
    words.append(vocabulary.take(pa.array(of_rank[last])))
    phrase = pc.binary_join_element_wise(*words, " ")
    return [spoken.dictionary.take(pa.array(lang[begin])), phrase, pa.array(counts, pa.int64())]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for part in (p for batch in batches for p in slices(batch, "text")):
        held.append(part)
        size += part["text"].nbytes
        if size >= BLOCK_BYTES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def count_phrases(docs: DataFrame, size: int, frequent: np.ndarray | None = None) -> DataFrame:
    """lang, phrase and n over all of ``docs`` (lang, text); see ``count_block``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            texts, langs = (block[c].combine_chunks() for c in ("text", "lang"))
            columns = count_block(texts, langs, size, frequent)
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "n"])

    return docs.mapInArrow(run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _phrase_hashes(phrases: DataFrame) -> DataFrame:
    """The hash of each phrase, as tasks compute it from a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pc.split_pattern(batch["phrase"], " ")
            each = _hashed(words.flatten()).reshape(len(batch), -1) if len(batch) else np.zeros((0, 0), np.uint64)
            hashes = _hashed(batch["lang"])
            for column in each.T:
                hashes = _mixed(hashes, column)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64))], names=["hash"])

    return phrases.select("lang", "phrase").mapInArrow(run, "hash long")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    A candidate has 2 to ``longest`` words and occurs a times, at least ``least``. Cut in
    two, its parts occur l and r times, and the language has n words. The score
    is ``1000 a n / (l r)``, rounded down, at the cut where that is lowest, the first of equals.
    Candidates that only occur inside one longer candidate are left out.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where(F.col("text").isNotNull())
    words = saved(count_phrases(docs, 1), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("words"))
    levels = [saved(words.where(F.col("n") >= least), "phrases")]
    for size in range(2, longest + 1):
        frequent = bitmap_of(_phrase_hashes(levels[-1]), bits_for(levels[-1].count()))
        levels.append(saved(count_phrases(docs, size, frequent).where(F.col("n") >= least), "phrases"))

    def union(frames: list[DataFrame]) -> DataFrame:
        whole = frames[0]
        for frame in frames[1:]:
            whole = whole.union(frame)
        return whole

    # What a longer phrase holds: the phrases that lack its first or its last word.
    split = F.split("phrase", " ")
    inner = F.explode(F.array(F.expr("slice(w, 1, size(w) - 1)"), F.expr("slice(w, 2, size(w) - 1)")))
    inside = union([*levels[2:], levels[0].limit(0)]).select("lang", "n", split.alias("w")).select("lang", "n", inner.alias("w"))
    inside = inside.groupBy("lang", F.array_join("w", " ").alias("phrase")).agg(F.max("n").alias("longer"))
    kept = union(levels[1:]).join(inside, ["lang", "phrase"], "left").where("longer is null or longer < n")

    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), split.alias("w")).withColumn(
        "k", F.explode(F.expr("sequence(1, size(w) - 1)"))
    )
    parts = union(levels)
    cuts = cuts.select(
        "lang", "phrase", "a", "k",
        F.array_join(F.expr("slice(w, 1, k)"), " ").alias("first"),
        F.array_join(F.expr("slice(w, k + 1, size(w) - k)"), " ").alias("rest"),
    )
    counted = cuts.join(parts.toDF("lang", "first", "l"), ["lang", "first"]).join(
        parts.toDF("lang", "rest", "r"), ["lang", "rest"]
    )
    wide = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    scored = counted.join(totals, "lang").withColumns(wide | {"n": F.col("words").cast("decimal(19,0)")})
    scored = scored.withColumn("score", F.expr("(a * n * 1000BD) div (l * r)"))
    lowest = F.min(F.struct("score", "k", *[F.col(c).cast("long").alias(c) for c in "alrn"])).alias("cut")
    best = scored.groupBy("lang", "phrase").agg(lowest).select("lang", "phrase", "cut.*")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    group = F.pmod(F.xxhash64("phrase"), F.lit(GROUPS))
    for keys in (["lang", group], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
        best = best.where(F.col("rank") <= top)
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
