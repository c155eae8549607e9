"""Packing and piece encoding against the tokenizer libraries."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from thermowatch.llm import packing, pieces


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    signs = "ab. \n\t▁é😀1  \x85\x1c"
    return [
        None, "", " ", "  ", "a  ", "  a", "\n \n", "x<|endoftext|> y", "<s> </s> <0x0A>", "▁a▁▁b",
        "a\x00b", *["twice"] * 2, "long words, " * 9000,
        *["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(300)],
    ]


def test_packed_pieces_hold_each_document_once(spark, texts):
    from tokenizers import Tokenizer

    rows = [(i, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length long")
    packed = packing.pack(packing.token_pieces(docs)).toPandas()
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = packed[packed.doc_id == i].sort_values("piece")
        assert own.piece.tolist() == list(range(len(own)))
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist()
        assert own.length.sum() == len(ids) and (own.length[1:] == 2048).all()
        for p in own.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
    for _, s in packed.groupby("sequence_id"):
        s = s.sort_values("offset")
        assert s.offset.tolist() == (s.length.cumsum() - s.length).tolist()
        assert s.length.sum() <= 2048
    assert packed.sequence_id.nunique() <= -(-packed.length.sum() // 2048) + 1


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.token_pieces(docs)).count() == 0
    assert pieces.encode_texts(docs).count() == 0


def fewest(lengths: list[int], size: int) -> int:
    """Fewest sequences for a handful of lengths, by trying every choice."""
    best = [len(lengths)]

    def place(k: int, free: list[int]) -> None:
        if len(free) >= best[0] and k < len(lengths) or len(free) > best[0]:
            return
        if k == len(lengths):
            best[0] = min(best[0], len(free))
            return
        for j in range(len(free)):
            if free[j] >= lengths[k] and free[j] not in free[:j]:
                place(k + 1, [f - lengths[k] if i == j else f for i, f in enumerate(free)])
        place(k + 1, [*free, size - lengths[k]])

    place(0, [])
    return best[0]


def test_reduction_never_costs_a_sequence():
    rng = random.Random(7)
    for _ in range(150):
        lengths = sorted(rng.choices(range(1, 21), k=rng.randint(1, 8)), reverse=True)
        counts = {x: lengths.count(x) for x in lengths}
        fixed = packing.fix_dominant(counts, 20)
        left = [x for x, n in counts.items() for _ in range(n)]
        used = [x for n, held in fixed for x in held * n]
        assert sorted(left + used) == sorted(lengths)
        rest = fewest(sorted(left, reverse=True), 20) if left else 0
        assert sum(n for n, _ in fixed) + rest == fewest(lengths, 20), lengths


def test_every_place_is_given_once():
    rng = random.Random(8)
    counts = {x: rng.randint(1, 50) for x in rng.sample(range(1, 2049), 300)}
    places = packing.plan_sequences(counts)
    assert set(places.length) == set(counts)
    assert (places.groupby("length")["first"].min() == 0).all()


def test_ids_and_text_equal_the_library(spark, texts):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for r in pieces.encode_texts(docs).collect():
        want = library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert r.ids == want
        assert r.decoded == library.decode(want)


def test_merging_many_words_equals_merging_each():
    encoder = pieces.MergeEncoder(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    rng = random.Random(10)
    signs = ["▁", "a", "b", "e", "th", "ing", "é", "ñ", "...", "\n", "😀", "1", "\x00"]
    words = ["".join(rng.choices(signs, k=rng.randint(0, 30))) for _ in range(3000)] + ["the" * 300, "", "▁"]
    found = encoder.merge_all(words)
    assert found == [encoder.merge(w) for w in words]
    spaced = [(k, w[1:]) for k, w in enumerate(words) if w.startswith("▁") and "▁" not in w[1:] and w != "▁"]
    assert spaced and all(found[k] == encoder.library.encode(w) for k, w in spaced)
