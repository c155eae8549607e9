"""Components of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from thermowatch.llm import jaccard, signatures
from thermowatch.llm.components import components


def shingles(text: str | None, size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + size]) for i in range(len(words) - size + 1))


def brute_groups(texts: dict[int, str | None], size: int) -> dict[int, int]:
    sets = {i: shingles(t, size) for i, t in texts.items()}
    group = {i: i for i in texts}
    ids = sorted(texts)
    for k, i in enumerate(ids):
        for j in ids[:k]:
            a, b = sets[i], sets[j]
            if a and b and group[i] != group[j] and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = {x: low if g == high else g for x, g in group.items()}
    return group


def made_up_texts(rng: random.Random) -> dict[int, str | None]:
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    shared = " ".join(rng.choices(words, k=60))
    texts: list[str | None] = [None, "", " \n", "One", "one ", "one two", "Ä ä", "ä ä"]
    for _ in range(60):
        base = rng.choices(words, k=rng.randint(5, 120))
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 0, 1, 3, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append("\t".join(copy).upper())
    texts += [f"{' '.join(rng.choices(words, k=20))} {shared}" for _ in range(60)]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("group_docs", [1000, 5])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, group_docs):
    monkeypatch.setattr(jaccard, "GROUP_DOCS", group_docs)
    monkeypatch.setattr(jaccard, "FEW_DOCS", 3)
    texts = made_up_texts(random.Random(group_docs))
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, counts int")
    found = jaccard.similar_groups(docs).collect()
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(shingles(t, 4)) for i, t in texts.items()}
    assert {r.doc_id: r.component_id for r in found} == brute_groups(texts, 4)


def test_exact_step_finds_what_no_band_holds(spark, monkeypatch):
    banded = jaccard._banded
    monkeypatch.setattr(jaccard, "_banded", lambda firsts: banded(firsts).limit(0))
    texts = made_up_texts(random.Random(3))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard.similar_groups(docs).collect()}
    assert found == brute_groups(texts, 4)


def test_one_of_each_group_stays_as_it_is(spark):
    text = "a text that is long enough to be compared with others by its words"
    rows = [(3, text, 1), (5, text, 2), (7, None, 3), (8, None, 4), (9, "other", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    kept = jaccard.keep_one_of_each(docs).orderBy("doc_id").collect()
    assert [tuple(r) for r in kept] == [rows[0], *rows[2:]]
    unnamed = [(None, text, 5), (None, "another", 6)]
    more = docs.union(spark.createDataFrame(unnamed, docs.schema))
    kept = jaccard.keep_one_of_each(more).orderBy("doc_id", "component_id").collect()
    assert [tuple(r) for r in kept] == [*unnamed, rows[0], *rows[2:]]
    assert jaccard.keep_one_of_each(docs.limit(0)).count() == 0


def test_tree_links_what_all_pairs_link():
    rng = np.random.default_rng(1)
    for _ in range(30):
        base = [np.unique(rng.integers(0, 2**63, rng.integers(1, 300)).astype(np.uint64)) for _ in range(6)]
        sets = [np.unique(np.r_[b[rng.random(len(b)) > 0.08], b[:1]]) for b in base for _ in range(12)]
        want = np.arange(len(sets))
        for i in range(len(sets)):
            for j in range(i):
                if signatures.similar(sets[i], sets[j]):
                    a, b = (np.frombuffer(signatures.parities(sets[k]), np.uint64) for k in (i, j))
                    assert signatures.may_be_similar(a, b)
                    want[want == max(want[i], want[j])] = min(want[i], want[j])
        assert (signatures.link(sets) == want).all()


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (200, 201)]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == (
        {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)} | {200: 200, 201: 200}
    )
    assert len(found) == 73
