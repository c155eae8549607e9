"""Text quality by weak supervision: rules vote or abstain, and EM weighs them.

Each rule looks at one property of a document and votes "good" (1), "bad" (-1)
or abstains (0). No rule is trusted outright. Expectation-maximisation over
the vote patterns of the whole corpus estimates how each rule votes on good
and on bad documents, without labels, and the posterior probability of "good"
decides. Documents that fail outright (below) take no part in the estimate. Everything runs as DataFrame expressions; the Spark driver only sees
the counts of vote patterns, at most ``3 ** len(RULES)`` rows.

A null text counts as an empty one. Documents of fewer than ``MIN_WORDS``
words, and those with more than ``MAX_REPEAT_PERCENT`` percent of their words in
repeated five-word windows, fail whatever the rules say.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermowatch.llm.tables import SPACES, packed_row, saved

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
SYMBOLS = "#*$%&|<>"
EM_ROUNDS = 200

#: What is assumed of a rule's votes before any are seen, and how much that weighs.
GOOD_VOTES = {-1: 0.01, 0: 0.2, 1: 0.79}
BAD_VOTES = {-1: 0.5, 0: 0.2, 1: 0.3}
BAD_SHARE = 0.1
PRIOR_SHARE = 0.01

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` as struct ``row``, with the counts the rules use."""
    df = docs.select(packed_row(docs).alias("row"), F.coalesce(docs[text], F.lit("")).alias("t"))
    df = df.select(
        "row",
        "t",
        F.array_remove(F.split("t", f"[{SPACES}]+"), "").alias("words"),
        F.filter(F.split("t", "\n"), lambda x: x.rlike(f"[^{SPACES}]")).alias("lines"),
    )
    # A window that starts within the last words is shorter, so it equals no other.
    window = F.transform(
        "words", lambda x, i: F.xxhash64(x, *[F.get("words", i + k) for k in range(1, WINDOW)])
    )
    df = df.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count("t", f"[^{SYMBOLS}]+").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        _count("t", r"[^\p{Lu}]+").alias("n_upper"),
        F.size(F.filter("lines", lambda x: x.rlike(rf"[.!?:;…][\"'»”)\]]*[{SPACES}]*$")))
        .cast("long")
        .alias("n_ended_lines"),
        window.alias("windows"),
    )
    # Only texts that repeat a window need to know where the repeats stand.
    df = df.withColumn(
        "ordered",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    ).drop("windows")
    repeated = F.filter(
        "ordered",
        lambda e, j: (e["h"] == F.get("ordered", j + 1)["h"])
        | (e["h"] == F.get("ordered", j - 1)["h"]),
    )
    df = df.withColumn(
        "starts", F.sort_array(F.transform(repeated, lambda e: e["i"]))
    ).drop("ordered")
    covered = F.transform(
        "starts",
        lambda s, j: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", j + 1) - s, F.lit(WINDOW))),
    )
    total = F.aggregate(covered, F.lit(0), lambda a, b: a + b)
    return df.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long")).drop("starts")


def _count(text: str, others: str) -> Column:
    """Characters of ``text`` outside the runs that pattern ``others`` matches."""
    return F.length(F.regexp_replace(text, others, "")).cast("long")


def _votes(value: Column, good: Column, bad: Column) -> Column:
    """1 where ``good`` holds, -1 where ``bad`` does, 0 otherwise or where undefined."""
    return F.when(value.isNull(), 0).when(bad, -1).when(good, 1).otherwise(0)


def _share(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole))


def rules() -> dict[str, Column]:
    """The voting rules, by name, over the columns of ``measure_text``."""
    length = F.col("n_words")
    word = _share("word_chars", "n_words")
    symbols = _share("n_symbols", "n_words")
    copies = _share("n_dup_lines", "n_lines")
    repeats = _share("n_repeat_words", "n_words")
    capitals = _share("n_upper", "word_chars")
    ended = _share("n_ended_lines", "n_lines")
    return {
        "vote_length": _votes(length, length >= 50, length < MIN_WORDS),
        "vote_word_length": _votes(word, word.between(3.5, 7), (word < 2.5) | (word > 12)),
        "vote_symbols": _votes(symbols, symbols < 0.03, symbols > 0.15),
        "vote_line_copies": _votes(copies, copies < 0.05, copies > 0.3),
        "vote_repeats": _votes(repeats, repeats < 0.05, repeats > 0.2),
        "vote_capitals": _votes(capitals, capitals < 0.1, capitals > 0.3),
        "vote_line_ends": _votes(ended, ended > 0.7, ended < 0.3),
    }


def fit_votes(patterns: list[tuple[tuple[int, ...], int]]) -> tuple[float, list[dict[int, float]]]:
    """EM over counted vote patterns of two hidden classes.

    Returns the log-odds of "good" before any vote and, for each rule, the
    log-odds that each of its three answers adds. ``PRIOR_SHARE`` of the documents'
    number counts as documents that voted by ``GOOD_VOTES`` and ``BAD_VOTES``, so a
    corpus without bad texts isn't split in two.
    """
    n_rules = len(patterns[0][0]) if patterns else 0
    total = sum(c for _, c in patterns)
    prior_good, prior_bad = (PRIOR_SHARE * total * p for p in (1 - BAD_SHARE, BAD_SHARE))
    base = math.log((1 - BAD_SHARE) / BAD_SHARE)
    weights = [{v: math.log(GOOD_VOTES[v] / BAD_VOTES[v]) for v in GOOD_VOTES} for _ in range(n_rules)]
    for _ in range(EM_ROUNDS if total else 0):
        good = [{v: prior_good * p for v, p in GOOD_VOTES.items()} for _ in range(n_rules)]
        bad = [{v: prior_bad * p for v, p in BAD_VOTES.items()} for _ in range(n_rules)]
        n_good, n_bad = prior_good, prior_bad
        for votes, count in patterns:
            p = _sigmoid(base + sum(w[v] for w, v in zip(weights, votes)))
            n_good += p * count
            n_bad += (1 - p) * count
            for k, v in enumerate(votes):
                good[k][v] += p * count
                bad[k][v] += (1 - p) * count
        before, base = base, math.log(n_good / n_bad)
        weights = [
            {v: math.log(g[v] / n_good) - math.log(b[v] / n_bad) for v in g} for g, b in zip(good, bad)
        ]
        if abs(base - before) < 1e-9:
            break
    return base, weights


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-50.0, min(50.0, x))))


def judge_quality(measured: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``p_good`` (0 to 1) and ``kept`` to measured rows.

    ``measured`` has the columns of ``measure_text``; it is saved once, since
    the estimation and the verdict both read it.
    """
    votes = rules()
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    table = saved(measured.withColumns(votes).withColumn("base_failed", failed), "quality")
    counted = table.where("not base_failed").groupBy(*votes).count().collect()
    base, weights = fit_votes([(tuple(r[v] for v in votes), r["count"]) for r in sorted(counted)])
    odds = F.lit(base)
    for name, weight in zip(votes, weights):
        vote = F.col(name)
        odds = odds + F.when(vote == 1, weight[1]).when(vote == -1, weight[-1]).otherwise(weight[0])
    return (
        table.withColumn("p_good", 1 / (1 + F.exp(-odds)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5))
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, that the rules judge good."""
    return judge_quality(measure_text(docs)).where("kept").select("row.*")
