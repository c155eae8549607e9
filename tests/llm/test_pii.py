"""Pattern spans against plain regular expressions; the model on invented held-out windows."""

from __future__ import annotations

import random
import re

import numpy as np

from thermowatch.llm import pii

# All personal data here is made up.
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"


def plain_spans(text: str) -> list[pii.Span]:
    out = [("email", *m.span()) for m in re.finditer(EMAIL, text)]
    out += [("ip", *m.span()) for m in re.finditer(IP, text) if max(map(int, m[0].split("."))) <= 255]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = re.sub("[^0-9]", "", m[0])
        if 13 <= len(d) <= 19 and pii.luhn(d):
            out.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append(("phone", *m.span()))
    return out


def test_patterns():
    rng = random.Random(11)
    texts = ["a@b@c.d@e.f", "@x.y", "1.2.3.4.5.6.7.8", "256.1.1.1", "4111 1111 1111 1111", "+1 (555) 010-0199 x"]
    texts += ["".join(rng.choices("a@.1 +-0é4(", k=rng.randint(0, 50))) for _ in range(20_000)]
    for t in texts:
        assert pii.pattern_spans(t) == plain_spans(t), t


def test_model_labels_new_windows():
    signs, gold = pii.labelled_windows(random.Random(99), 500)
    found = pii.decode(pii.trained(), signs.T).T
    personal = gold > 0
    assert (found == gold).mean() > 0.97
    assert (found[personal] > 0).mean() > 0.9 and (found[~personal] == 0).mean() > 0.97


def test_names_without_digits_are_found():
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("aaeeioulnrstdm", k=rng.randint(3, 8)))
    before, after = ([" ".join(word() for _ in range(6)) for _ in range(300)] for _ in range(2))
    names = [f"{rng.choice(['Mrs.', 'Frau', 'Herr', 'Mr.'])} {word().capitalize()}" for _ in range(300)]
    found = pii.model_spans(pii.trained(), [f"{b} {n} {a}" for b, n, a in zip(before, names, after)])
    hits = [any(s < len(b) + 1 + len(n) and e > len(b) + 1 for _, s, e in f) for b, n, f in zip(before, names, found)]
    assert sum(hits) > 0.6 * len(hits), sum(hits)
    plain = pii.model_spans(pii.trained(), before + after)
    assert not any(plain)


def test_stretches_give_the_labels_of_one_pass():
    rng, moves = np.random.default_rng(5), pii.trained()["moves"]
    for spread in (3, 6):
        scores = rng.normal(0, spread, (4000, len(pii.LABELS))).astype(np.float32)
        scores[:, 0] += 4
        edges = np.zeros(len(scores), bool)
        edges[[0, -1]] = True
        scores[edges, 0] = 1e5
        whole = pii.best_labels(moves, scores, np.array([len(scores)]))
        assert whole.any() and (pii.joint_labels(moves, scores, edges) == whole).all()


def test_spans_and_masks(spark):
    long = "plain words only " * 8000
    rows = [(1, "Call 555-010-0199 or ann@example.com now", 0), (2, None, 0), (3, "", 0), (4, long, 0), (4, long, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    found = {r.doc_id: r for r in pii.find(docs).collect()}
    assert found[1].spans == "email:21:36,phone:5:17" and found[1].n_email == 1 and found[1].n_phone == 0
    assert found[2].spans == found[3].spans == found[4].spans == ""
    texts = [r.text for r in pii.masked(docs).orderBy("doc_id").collect()]
    assert texts == ["Call [phone] or [email] now", None, "", long, long]
    assert pii.find(docs.limit(0)).count() == 0


def test_numbers_stay_whole_wherever_they_stand():
    w = pii.trained()
    made_up = [
        ("a ricldedi h lo ottnscnda rocsonlrn sotc ", "112.58.9774", " ctos nrlnoscor adncsntto ol h idedlcir a"),
        ("r d as tltdatnn nehohdr oisidn lrtnntolr cain ", "227.28.9363", " niac rlotnntrl ndisio rdhohen nntadtlt sa d r"),
    ]
    for before, number, after in made_up:
        texts = [("so " * 11)[:k] + before + number + after for k in range(32)]
        for text in texts:
            found = pii.model_spans(w, [text])[0]
            assert [text[start:end] for _, start, end in found] == [number], text
