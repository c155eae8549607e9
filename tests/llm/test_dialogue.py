"""Every participant's view, rebuilt from its segments."""

from __future__ import annotations

from collections import defaultdict

from thermowatch.llm import dialogue

# Made-up conversation turns.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "ann", "Hi <|end|> all"), (1, 2, "bob", None),
    (1, 2500, "ann", "Bye"), (1, None, None, "lost"), (1, 1001, "cy", "é"), (2, 0, "system", "alone"),
    (None, 0, "ann", "nowhere"), (3, 0, "ann", "same"), (3, 0, "ann", "same"),
]


def test_views(spark):
    rows = dialogue.rotate(spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string"))
    views = defaultdict(list)
    for r in rows.orderBy("start").collect():
        assert r.start == sum(len(x.segment) for x in views[r.conv_id, r.speaker])
        views[r.conv_id, r.speaker].append(r)
    text = {k: "".join(r.segment for r in v) for k, v in views.items()}
    assert set(text) == {(1, "ann"), (1, "bob"), (1, "cy"), (3, "ann")}
    assert text[1, "bob"] == (
        "<|system|>\nBe brief.<|end|>\n<|user|>\nann: Hi < |end|> all<|end|>\n<|assistant|>\n<|end|>\n"
        "<|user|>\ncy: é<|end|>\n<|user|>\nann: Bye<|end|>\n<|user|>\nunknown: lost<|end|>\n"
    )
    assert text[3, "ann"] == "<|assistant|>\nsame<|end|>\n" * 2
    assert all(r.learned == (r.role == r.speaker) for v in views.values() for r in v)
