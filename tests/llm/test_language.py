"""Language prediction on held-out texts that the test makes up."""

from __future__ import annotations

import random

from thermowatch.llm import language

SOUNDS = {"aa": "ba be bi lo la mu".split(), "bb": "krz szt prz owy ski".split(), "cc": "öü ää nyt kää".split()}


def text(rng: random.Random, lang: str, n: int = 30) -> str:
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_learned_languages_are_found_in_new_texts(spark):
    rng = random.Random(9)
    langs = [rng.choice(sorted(SOUNDS)) for _ in range(200)]
    schema = "doc_id long, text string, lang string, score string"
    known = spark.createDataFrame([(i, text(rng, x), x, "old") for i, x in enumerate(langs)], schema)
    model = language.learn(known)
    new = [(i, text(rng, x), None, x) for i, x in enumerate(langs)]
    new += [(900, None, None, "und"), (901, "", None, "und"), (902, "12 ... 34", None, "und")]
    new += [(903, text(rng, "aa", 50_000) + " " + text(rng, "bb", 20_000), None, "aa")]
    found = language.identify(spark.createDataFrame(new, schema), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {r[0]: r[3] for r in new}
    by_id = {r.doc_id: r.score for r in found}
    assert 0.65 < by_id[903] < 0.78 and by_id[900] == 0 and all(0 <= s <= 1 for s in by_id.values())


def test_every_labelled_text_is_learned_from(spark):
    words = [chr(0x4E00 + i) * 3 for i in range(50)]
    rows = [(i, "zz", "lorem") for i in range(9000)] + [(9000 + i, "zz", w) for i, w in enumerate(words)]
    model = language.learn(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    bins, starts = language._trigrams(words)
    unseen = model.grams[:-1].min()
    assert (model.grams[bins[starts]] > unseen).all()


def test_pipeline_form_keeps_rows_as_they_are(spark):
    rng = random.Random(10)
    rows = [(i, text(rng, "aa"), "aa", "x") for i in range(20)] + [(50, "123", "aa", "y"), (51, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string")
    assert sorted(tuple(r) for r in language.keep_identified(docs).collect()) == rows[:20]
    assert language.keep_identified(docs.limit(0)).count() == 0


def test_languages_without_labels_are_left_out(spark):
    rng = random.Random(11)
    rows = [(i, text(rng, x), x) for i, x in enumerate(["aa", "bb"] * 100)]
    rows += [(300 + i, text(rng, x), None) for i, x in enumerate(["aa", "bb"] * 20)]
    rows += [(400, text(rng, "aa") + " " + text(rng, "bb"), None), (401, text(rng, "aa", 2), None)]
    # Made-up numbers and keys.
    rows += [(402, text(rng, "aa") + " 4716 2210 93ab41c07 5" * 20, None)]
    other = [(500 + i, text(rng, "cc"), None) for i in range(40)]
    docs = spark.createDataFrame(rows + other, "doc_id long, text string, lang string")
    assert sorted(tuple(r) for r in language.keep_identified(docs).collect()) == rows
