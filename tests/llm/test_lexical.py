"""Ranked search against a plain scorer."""

from __future__ import annotations

import math
import random
import re

from thermowatch.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return TERM.findall(lowered)


def ranked(docs: list, items: dict, k: int) -> list[tuple]:
    split = [(i, terms(t)) for i, t in docs]
    n_docs, total = sum(1 for _, t in split if t), sum(len(t) for _, t in split)
    rows = []
    for item, text in items.items():
        scores = []
        for doc_id, own in split:
            score = 0
            for t in set(terms(text)) if own else ():
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in o for _, o in split) + 1)))
                m = 50 + 50 * len(own) * n_docs // total
                score += w * (1_000_000_000 * own.count(t) // (1000 * own.count(t) + 20 * m))
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item, r + 1, d, -s) for r, (s, d) in enumerate(sorted(scores)[:k])]
    return sorted(rows)


def test_equals_a_plain_scorer(spark, monkeypatch):
    monkeypatch.setattr(lexical, "BLOCK_BYTES", 60)
    monkeypatch.setattr(lexical, "CELLS", 20)
    rng = random.Random(3)
    words = ["Ab", "ab", "b", "É", "é", "日本", "x1", "1", "zebra", "the", "THE", "a\u3000b", "\x85"]
    signs = [" ", ",", "\n", "--", "\x00", "_", "\x7f"]
    make = lambda n: "".join(rng.choice(words) + rng.choice(signs) for _ in range(n))
    docs = [(i, make(rng.randint(0, 12))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, " ,, "), (203, "ab"), (204, "ab"), (205, "the long " * 30_000)]
    items = {i: make(rng.randint(1, 6)) for i in range(9)} | {20: None, 21: "...", 22: "nowhere"}
    # Columns of the same names as the operator's own must not disturb it.
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, n int, held string")
    asked = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = lexical.search(table.repartition(3), asked, k=7).collect()
    assert sorted(map(tuple, found)) == ranked(docs, items, 7)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "red fox"), (1, "red fox"), (2, "hen"), (None, "fox")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "fox"), (5, "fox"), (None, "hen")], "item_id long, text string")
    assert [r["rank"] for r in lexical.search(docs, items).orderBy("rank").collect()] == [1, 2]
    assert lexical.search(docs.limit(0), items).count() == 0
    assert lexical.search(docs, items.limit(0)).count() == 0
