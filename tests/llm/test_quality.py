"""Quality measures against a plain count, and the verdict on good and bad texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from thermowatch.llm.quality import fit_votes, judge_quality, keep_good, measure_text


def brute_measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def prose(rng: random.Random, n: int) -> str:
    """Made-up sentences of random words."""
    words = ["".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 9))) for _ in range(n)]
    return " ".join(words).capitalize() + "."


ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "a a a a a a a a a a a a",
    "a b c d e x a b c d e a b c d e",
    "  lead ing \x0b mid\x0cdle\r\nx\n\nx\n x \nx",
    "é 😀 ## <b> | | $5 & 6%\n\n\n",
    "b c d e f\nb c d e f\nb c d e f g",
]


def test_measures_equal_plain_counts(spark):
    rng = random.Random(1)
    texts = ODD_TEXTS + [
        "".join(rng.choices("ab \n#", weights=[5, 4, 5, 1, 1], k=rng.randint(0, 80))) for _ in range(200)
    ] + ["word " * 30_000]
    rows = [(i, t, "kept as it is") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string")
    for r in measure_text(docs).collect():
        want = brute_measures(r.row.text)
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == want, r.row.text


def test_bad_texts_go_and_good_ones_stay(spark):
    rng = random.Random(2)
    rows = [(i, "\n".join(prose(rng, 40) for _ in range(3))) for i in range(300)]
    rows += [(1000 + i, prose(rng, 90).replace(" ", "### ")) for i in range(20)]
    rows += [(2000 + i, "same words again and again here. " * 20) for i in range(20)]
    rows += [(3000, None), (3001, ""), (0, rows[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(r.doc_id for r in keep_good(docs).collect())
    assert kept == sorted([*range(300), 0])


def test_clean_corpus_stays_whole_and_empty_table_works(spark):
    rng = random.Random(3)
    docs = spark.createDataFrame([(i, prose(rng, 60)) for i in range(50)], "doc_id long, text string")
    assert keep_good(docs).count() == 50
    assert judge_quality(measure_text(docs.limit(0))).count() == 0


def test_rule_that_disagrees_with_the_rest_counts_less():
    patterns = [((1, 1, 1), 900), ((-1, -1, 1), 60), ((-1, -1, -1), 40), ((1, 1, -1), 100)]
    _, weights = fit_votes(patterns)
    assert weights[0][-1] < weights[2][-1] < 0.5
