"""Phrase counts and scores against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from thermowatch.llm import phrases


def plain(docs: list[tuple], least: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for text, lang in docs:
        own = counts.setdefault(lang or "und", Counter())
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            own.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    rows = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        hidden = {
            q[i:j]
            for q, c in candidates.items()
            for i in range(len(q))
            for j in range(i + 2, len(q) + 1)
            if j - i < len(q) and c >= f[q[i:j]]
        }
        found = []
        for p, a in candidates.items():
            if p not in hidden:
                cuts = [(1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top]):
            rows.append((lang, rank + 1, p.decode(), -a, left, right, n, -score))
    return sorted(rows)


@pytest.mark.parametrize("tiles", [phrases.TILES, [(0, 2, 0, 2), (0, 1, 2, 9), (2, 9, 0, 1)]])
def test_equals_a_plain_count(spark, monkeypatch, tiles):
    monkeypatch.setattr(phrases, "TILES", tiles)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 2000)
    rng = random.Random(6)
    words = ["a", "A", "b", "é", "　x", "of", "course", "\x00", "日本", "-"]
    ends = [" ", " ", " ", " ", "\t ", ". ", ",", "\n"]
    docs = []
    for i in range(400):
        text = "".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randint(0, 30)))
        docs.append((text + "of course not" * (i % 3), rng.choice(["en", "fr", None])))
    docs += [(None, "en"), ("", "en"), ("...", "de"), ("only words", "it"), ("a b " * 20_000, "en"), ("a b a", "en")]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "text string, lang string, n int, phrase string")
    found = phrases.collocations(table.repartition(3), least=6, top=150).collect()
    want = plain(docs, least=6, top=150)
    assert len({r[0] for r in want}) == 3 and max(len(r[2].split(" ")) for r in want) == 5
    assert sorted(map(tuple, found)) == want


def test_no_frequent_phrase(spark):
    docs = spark.createDataFrame([("some words", "en")], "text string, lang string")
    assert phrases.collocations(docs).count() == 0
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_pairs_are_counted_once():
    rng = np.random.default_rng(2)
    left, right = (np.minimum(rng.zipf(1.3, 300_000), 90_000).astype(np.int64) - 1 for _ in "lr")
    a, b, n = phrases.count_pairs(left, right)
    assert dict(zip(zip(a.tolist(), b.tolist()), n.tolist())) == Counter(zip(left.tolist(), right.tolist()))
