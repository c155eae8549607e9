"""Languages of a document as a mixture, from character n-grams.

``learn`` counts the character trigrams of each language over all labelled documents.
A word then has a likelihood under every language, and
expectation-maximisation estimates in what proportions a document mixes them.
A language belongs to the document only if it raises the likelihood by more than
``PENALTY`` (times the logarithm of the number of words). The largest proportion
within that set gives the prediction and its score.

Texts that are null or hold no letter get ``und`` and score 0, as do all texts
where no language could be learned.

The proportions only compare the learned languages. Whether a text is in any of them
shows in the mean log-likelihood of its trigrams: ``learn_fits`` measures it on labelled
texts that weren't learned from, and a text far below those of its language is in another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from thermowatch.llm.chunks import column, slices
from thermowatch.llm.tables import packed_row

UNKNOWN = "und"
BINS = 1 << 17
EM_ROUNDS = 6
PENALTY = 2.0
#: The mean log-likelihood of so few trigrams is as much chance as it is the text's own.
FEW_GRAMS = 100
#: Labelled texts count as spread by this much at least, in log-likelihood a trigram.
LEAST_SPREAD = 0.5


@dataclass
class Model:
    """Log-probabilities of hashed trigrams: one row per bin, one column per language."""

    languages: list[str]
    grams: np.ndarray


def _trigrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bins of the trigrams of all words, with a space around each, and where words start."""
    signs = np.frombuffer(f" {' '.join(words)}  ".encode("utf-32-le"), "<u4")
    mixed = signs[:-2] * np.uint32(0x9E3779B1) + signs[1:-1] * np.uint32(0x85EBCA77)
    mixed = (mixed + signs[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    bins = (mixed >> np.uint32(15)).astype(np.int64)
    bins[signs[1:-1] == 32] = BINS  # it would reach into the next word
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    return bins, np.cumsum(lengths) - lengths


def _without_digits(words: list[str]) -> np.ndarray:
    """Which of the trigrams of ``_trigrams`` hold no digit."""
    signs = np.frombuffer(f" {' '.join(words)}  ".encode("utf-32-le"), "<u4")
    digit = (signs >= ord("0")) & (signs <= ord("9"))
    return ~(digit[:-2] | digit[1:-1] | digit[2:])


def _words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct lower-case words, their codes in order, and each text's number of words."""
    lowered = pc.replace_substring(pc.utf8_lower(pc.fill_null(texts, "")), "\x00", " ")
    cut = pc.utf8_split_whitespace(lowered)
    coded = cut.flatten().dictionary_encode()
    return coded.dictionary.to_pylist(), np.asarray(coded.indices), np.diff(np.asarray(cut.offsets))


def labelled_texts(docs: DataFrame) -> tuple[list[str], DataFrame]:
    """The non-null ``lang`` values of ``docs``, and all texts that have one."""
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    return sorted(r["lang"] for r in labelled.select("lang").distinct().collect()), labelled


def learn(docs: DataFrame) -> Model:
    """Learn every non-null ``lang`` value of ``docs`` from all texts that have it."""
    return learn_texts(*labelled_texts(docs))


def learn_texts(languages: list[str], labelled: DataFrame) -> Model:
    """Learn the languages from all texts of ``labelled``."""
    if not languages:
        return Model([], np.zeros((BINS + 1, 0), np.float32))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), BINS + 1), np.int64)
        for part in (p for batch in batches for p in slices(batch, "text")):
            words, codes, sizes = _words(part["text"])
            if not len(codes):
                continue
            bins, _ = _trigrams(words)
            word = np.repeat(np.arange(len(words)), [len(w) + 1 for w in words])
            owner = np.repeat([languages.index(x) for x in part["lang"].to_pylist()], sizes)
            for k in set(owner.tolist()):
                often = np.bincount(codes[owner == k], minlength=len(words))
                total[k] += np.bincount(bins[: len(word)], often[word], BINS + 1).astype(np.int64)
        total[:, BINS] = 0
        lang, gram = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.int32()), pa.array(gram, pa.int32()), pa.array(total[lang, gram])],
            names=["lang", "gram", "n"],
        )

    grams = labelled.mapInArrow(count, "lang int, gram int, n long")
    table = np.full((BINS + 1, len(languages)), 0.5)
    found = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    table[found["gram"], found["lang"]] += found["n"]
    table = np.log(table / table.sum(axis=0))
    table[BINS] = 0
    return Model(languages, table.astype(np.float32))


def mixtures(
    model: Model, texts: pa.Array, with_fit: bool = True
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Index of the main language of each text and its proportion; -1 and 0 without words.

    Then the mean log-likelihood of its trigrams under the mixture, and their number; 0 unless ``with_fit``.
    Trigrams with a digit are left out there, since numbers and keys belong to no language.
    """
    words, codes, sizes = _words(texts)
    main, score = np.full(len(sizes), -1), np.zeros(len(sizes))
    fit_of_text, n_grams = np.zeros(len(sizes)), np.zeros(len(sizes), np.int64)
    if not len(codes) or not model.languages:
        return main, score, fit_of_text, n_grams
    bins, starts = _trigrams(words)
    fit = np.add.reduceat(model.grams[bins], starts, axis=0)
    top = fit.max(axis=1, keepdims=True)
    likely = np.exp(fit - top)[codes]

    used = sizes > 0
    n = sizes[used]
    begins = np.cumsum(n) - n
    n_languages = len(model.languages)
    mix = np.full((len(n), n_languages), 1 / n_languages, np.float32)
    for _ in range(EM_ROUNDS):
        part = likely * np.repeat(mix, n, axis=0)
        part /= part.sum(axis=1, keepdims=True)
        mix = np.add.reduceat(part, begins, axis=0) / n[:, None]

    # The languages with the largest shares, as many as the penalised likelihood allows.
    order = np.argsort(-mix, axis=1, kind="stable")
    rank = np.argsort(order, axis=1)
    best, share = np.full(len(n), -np.inf), np.zeros(len(n))
    for k in range(1, n_languages + 1):
        chosen = np.where(rank < k, mix, 0) + 1e-30
        chosen /= chosen.sum(axis=1, keepdims=True)
        each = np.log((likely * np.repeat(chosen.astype(np.float32), n, axis=0)).sum(axis=1) + 1e-30)
        value = np.add.reduceat(each, begins) - PENALTY * (k - 1) * np.log(n + 1)
        better = value > best
        best[better], share[better] = value[better], chosen.max(axis=1)[better]
    main[used], score[used] = order[:, 0], share
    if not with_fit:
        return main, np.clip(score, 0, 1), fit_of_text, n_grams

    counted = _without_digits(words) & (bins != BINS)
    fit = np.add.reduceat(model.grams[bins] * counted[:, None], starts, axis=0)
    top = fit.max(axis=1, keepdims=True)
    each = np.log((np.exp(fit - top)[codes] * np.repeat(mix, n, axis=0)).sum(axis=1) + 1e-30) + top[codes, 0]
    n_grams[used] = np.add.reduceat(np.add.reduceat(counted.astype(np.int64), starts)[codes], begins)
    fit_of_text[used] = np.add.reduceat(each.astype(float), begins) / np.maximum(n_grams[used], 1)
    return main, np.clip(score, 0, 1), fit_of_text, n_grams


def learn_fits(languages: list[str], labelled: DataFrame) -> np.ndarray:
    """For each language the median fit of labelled texts, and how far below it others may lie.

    Half of the texts are measured with what the other half teaches. The distance is twice
    that of the lowest hundredth. It has no bound for a language without a measured text.
    """
    limits = np.tile([0.0, np.inf], (len(languages), 1))
    if not languages:
        return limits
    half = F.shiftright(F.xxhash64("doc_id"), 20).bitwiseAND(F.lit(1))
    model = learn_texts(languages, labelled.where(half == 0))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            main, _, fits, n = mixtures(model, part["text"])
            right = (main == [languages.index(x) for x in part["lang"].to_pylist()]) & (n > 0)
            columns = [main[right].astype(np.int32), fits[right].round(2), _chance(n[right]).round(2)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["lang", "fit", "chance"])

    # Texts are counted by their rounded values, of which there are few however many texts there are.
    measured = labelled.where(half == 1).mapInArrow(measure, "lang int, fit double, chance double")
    for k, texts in measured.groupBy("lang", "fit", "chance").count().toPandas().groupby("lang"):
        middle = _quantile(texts["fit"], texts["count"], 0.5)
        below = _quantile((middle - texts["fit"]) / texts["chance"], texts["count"], 0.99)
        limits[k] = middle, 2 * max(LEAST_SPREAD, below)
    return limits


def _quantile(values: pd.Series, counts: pd.Series, share: float) -> float:
    """The value that ``share`` of all reach at most, each counted as often as it occurs."""
    order = np.argsort(values.to_numpy())
    up_to = np.cumsum(counts.to_numpy()[order])
    return float(values.to_numpy()[order][np.searchsorted(up_to, share * up_to[-1])])


def _chance(n_grams: np.ndarray) -> np.ndarray:
    """How much wider than long texts those with so many trigrams are spread."""
    return np.sqrt(1 + FEW_GRAMS / np.maximum(n_grams, 1))


def identify(docs: DataFrame, model: Model, limits: np.ndarray | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, which replace columns of those names.

    The rows may also come packed in one struct column ``row``. With the ``limits`` of
    ``learn_fits``, texts that fit none of the languages get ``und`` too.
    """
    docs = docs.drop("lang_pred", "score")
    schema = StructType(
        [*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    )
    names = np.array([*model.languages, UNKNOWN], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            texts = column(part, "text")
            main, score, fits, n = mixtures(model, texts, limits is not None)
            if limits is not None and len(limits):
                middle, below = limits[main].T
                main = np.where((n > 0) & (fits < middle - below * _chance(n)), -1, main)
            letters = pc.match_substring_regex(pc.fill_null(texts, ""), r"\p{L}")
            main = np.where(np.asarray(letters), main, -1)
            new = [pa.array(names[main], pa.string()), pa.array(np.where(main < 0, 0.0, score))]
            yield pa.RecordBatch.from_arrays([*part.columns, *new], names=schema.names)

    return docs.mapInArrow(run, schema)


def keep_identified(docs: DataFrame, least: float = 0.4) -> DataFrame:
    """The rows of ``docs``, unchanged, of which one language makes up ``least`` or more.

    Texts in a language that no labelled text has are left out.
    """
    languages, labelled = labelled_texts(docs)
    model, limits = learn_texts(languages, labelled), learn_fits(languages, labelled)
    found = identify(docs.select(packed_row(docs).alias("row")), model, limits)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least)).select("row.*")
