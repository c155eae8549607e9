"""Personal data in texts: fixed patterns, and a character model for what they miss.

The patterns find e-mail addresses, IP addresses, card numbers that pass the Luhn
test and international phone numbers. A bidirectional LSTM with CRF
transitions, trained in numpy on labelled spans, adds others: local phone and identity
numbers, titled names and street addresses. It reads the whole text in windows of
``WINDOW`` characters that overlap by ``OVERLAP``. There a character's label scores are
the mean over both windows, where a window counts more the farther its border is. Each
text is then decoded as a whole, so that no window's border can cut a span.

A null text counts as an empty one. An empty table gives no rows, and repeated rows are
each answered alike. Texts of any length are read to their end.
"""

from __future__ import annotations

import functools
import hashlib
import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermowatch.llm.chunks import slices

KINDS = ["email", "ip", "card", "phone"]
LABELS = ["", *KINDS, "id", "name", "address"]
WINDOW = 256
OVERLAP = 32
STEP = WINDOW - OVERLAP
#: Windows scored at once.
LANES = 512
HIDDEN = 12
TRAIN_ROUNDS = 600
TRAIN_WINDOW = 64
TRAIN_BATCH = 96
SHORTEST = 7
#: Kinds that are told by their words, not by an @ or ``SHORTEST`` digits. Names hold no digit, addresses do.
WORDED = ["name", "address"]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NAME = re.compile(r"[A-Za-z0-9._%+-]+\Z")
# Digits before a start would have belonged to the match, so none can stand there.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_EDGES = " \n.,;:!?\"'#$%&*|=/-_"

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    doubled = [int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind and then by start."""
    found: list[Span] = []
    at, end = text.find("@"), 0
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        if domain:
            start = at
            while start > end and _NAME.match(text, start - 1, start):
                start -= 1
            if start < at:
                end = domain.end()
                found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


# --- The character model -------------------------------------------------------------------

_OWN_CLASS = "@.-+() \n_%\"'=/:,#*|"


DIGIT = len(_OWN_CLASS)


@functools.cache
def _classes() -> np.ndarray:
    """Class of each code point up to 127, then of all others: digits share one, letters don't."""
    letters = string.ascii_letters
    table = np.full(129, DIGIT + 1 + len(letters), np.int64)
    for c in map(chr, range(128)):
        if c.isdigit():
            table[ord(c)] = DIGIT
        elif c in letters:
            table[ord(c)] = DIGIT + 1 + letters.index(c)
        elif c in _OWN_CLASS:
            table[ord(c)] = _OWN_CLASS.index(c)
    return table


#: Letters about as often as in European languages.
_LETTERS = "aaaaeeeeeeiiiinnnnoooorrrrssssttttddllllhhccuuummppggbbffvvwkyzxjq"


def _made_up(rng: random.Random) -> tuple[str, int]:
    """An invented personal datum, or a harmless number (label 0)."""
    digits = lambda *n: ["".join(rng.choices("0123456789", k=k)) for k in n]
    word = lambda: "".join(rng.choices(_LETTERS, k=rng.randint(2, 8)))
    title = rng.choice(["Mr", "Mr.", "Mrs", "Mrs.", "Ms", "Ms.", "Dr.", "Herr", "Frau"])
    road = rng.choice(["Street", "Road", "Avenue", "Lane"])
    sign = rng.choice("- .")
    makers = [
        lambda: (f"{word()}{rng.choice(['', '.', '_'])}{word()}@{word()}.{rng.choice(['com', 'org', 'de'])}", 1),
        lambda: (".".join(str(rng.randint(0, 255)) for _ in range(4)), 2),
        lambda: (rng.choice(["", " ", "-"]).join(digits(4, 4, 4, 4)), 3),
        lambda: ("+" + sign.join(digits(rng.randint(1, 2), 3, 3, 4)), 4),
        lambda: (f"({digits(3)[0]}) {'-'.join(digits(3, 4))}", 4),
        lambda: (sign.join(digits(3, 3, 4)), 4),
        lambda: ("-".join(digits(3, 2, 4)), 5),
        lambda: (" ".join([title, *(word().capitalize() for _ in range(rng.randint(1, 2)))]), 6),
        lambda: (f"{rng.randint(1, 999)} {word().capitalize()} {road}", 7),
        lambda: (digits(rng.randint(1, 6))[0], 0),
        lambda: ("".join(rng.choices("0123456789abcdef", k=rng.choice([16, 32, 40]))), 0),
        lambda: (f"{rng.randint(1900, 2100)}-{rng.randint(10, 12)}-{rng.randint(10, 31)}", 0),
        lambda: (f"{rng.randint(0, 99)}.{rng.randint(0, 99)}", 0),
        lambda: (f"{rng.randint(0, 999)},{digits(3)[0]}.{digits(2)[0]}", 0),
        lambda: (f"{word()}@{word()}", 0),
    ]
    return rng.choice(makers)()


def labelled_windows(rng: random.Random, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Character classes and labels of ``n`` invented windows."""
    signs, labels = np.zeros((n, TRAIN_WINDOW), np.int64), np.zeros((n, TRAIN_WINDOW), np.int64)
    for k in range(n):
        text, marks = "", []
        loud, proud = rng.random() < 0.1, rng.random() < 0.2
        word = ""
        while len(text) < 2 * TRAIN_WINDOW:
            if rng.random() < 0.2:
                part, label = _made_up(rng)
            else:
                # Words may recur, and all be loud or begin with a capital.
                if not word or rng.random() < 0.9 - 0.5 * proud:
                    word = "".join(rng.choices(_LETTERS + "é", k=rng.randint(1, 9)))
                part, label = word, 0
                part = part.upper() if loud else part.capitalize() if proud or rng.random() < 0.2 else part
            after = rng.choice([" "] * 8 + [", ", ".\n", ". ", '" ', "### ", "!! "])
            text += part + after
            marks += [label] * len(part) + [0] * len(after)
        start = rng.randrange(TRAIN_WINDOW)
        codes = np.minimum(np.frombuffer(text.encode("utf-32-le"), "<u4"), 128)
        signs[k] = _classes()[codes[start : start + TRAIN_WINDOW]]
        labels[k] = marks[start : start + TRAIN_WINDOW]
    return signs, labels


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _lstm(signs: np.ndarray, inputs: np.ndarray, within: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Hidden states (time, window, HIDDEN); gates are in, forget, out and new."""
    steps, n = signs.shape
    h = c = np.zeros((n, HIDDEN), np.float32)
    states = np.empty((steps, n, HIDDEN), np.float32)
    for t in range(steps):
        gates = inputs[signs[t]] + h @ within
        on = _sigmoid(gates[:, : 3 * HIDDEN])
        i, f, o = on[:, :HIDDEN], on[:, HIDDEN : 2 * HIDDEN], on[:, 2 * HIDDEN :]
        g = np.tanh(gates[:, 3 * HIDDEN :])
        before, h_before = c, h
        c = f * c + i * g
        squashed = np.tanh(c)
        h = o * squashed
        states[t] = h
        if keep is not None:
            keep.append((i, f, o, g, before, squashed, h_before))
    return states


def _lstm_back(signs, inputs, within, kept, into) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of ``inputs`` and ``within`` for the gradient ``into`` of the states."""
    d_inputs, d_within = np.zeros_like(inputs), np.zeros_like(within)
    dh = dc = np.zeros_like(into[0])
    for t in range(len(signs) - 1, -1, -1):
        i, f, o, g, before, squashed, h_before = kept[t]
        dh = dh + into[t]
        dc = dc + dh * o * (1 - squashed**2)
        gates = np.concatenate(
            [dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)],
            axis=1,
        )
        d_inputs += (np.arange(len(inputs))[:, None] == signs[t]).astype(np.float32) @ gates
        d_within += h_before.T @ gates
        dh, dc = gates @ within.T, dc * f
    return d_inputs, d_within


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _crf_gradient(scores: np.ndarray, moves: np.ndarray, gold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the negative log-likelihood of labels ``gold`` (time, window)."""
    steps, n, k = scores.shape
    ahead, back = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + moves, 1)
    for t in range(steps - 2, -1, -1):
        back[t] = _log_sum(moves + (scores[t + 1] + back[t + 1])[:, None, :], 2)
    total = _log_sum(ahead[-1], 1)
    d_scores = np.exp(ahead + back - total[None, :, None])
    pairs = ahead[:-1, :, :, None] + moves + (scores[1:] + back[1:])[:, :, None, :] - total[None, :, None, None]
    d_moves = np.exp(pairs).sum(axis=(0, 1))
    np.subtract.at(d_moves, (gold[:-1].ravel(), gold[1:].ravel()), 1)
    d_scores -= np.eye(k, dtype=np.float32)[gold]
    return d_scores / n, d_moves / n


@functools.cache
def trained(seed: int = 1) -> dict[str, np.ndarray]:
    """Weights of the model, trained with Adam on invented labelled windows."""
    rng, made = np.random.default_rng(seed), random.Random(seed)
    n_signs, k = int(_classes().max()) + 1, len(LABELS)
    shapes = {
        "inputs": (n_signs, 4 * HIDDEN), "within": (HIDDEN, 4 * HIDDEN),
        "inputs_back": (n_signs, 4 * HIDDEN), "within_back": (HIDDEN, 4 * HIDDEN),
        "out": (2 * HIDDEN, k), "bias": (k,), "moves": (k, k),
    }
    w = {name: rng.normal(0, 0.3, s).astype(np.float32) for name, s in shapes.items()}
    first, second = ({name: np.zeros_like(x) for name, x in w.items()} for _ in range(2))
    for step in range(1, TRAIN_ROUNDS + 1):
        signs, gold = (x.T for x in labelled_windows(made, TRAIN_BATCH))
        kept, kept_back = [], []
        states = np.concatenate(
            [
                _lstm(signs, w["inputs"], w["within"], kept),
                _lstm(signs[::-1], w["inputs_back"], w["within_back"], kept_back)[::-1],
            ],
            axis=2,
        )
        d_scores, d_moves = _crf_gradient(states @ w["out"] + w["bias"], w["moves"], gold)
        into = d_scores @ w["out"].T
        grads = {"moves": d_moves, "bias": d_scores.sum(axis=(0, 1))}
        grads["out"] = states.reshape(-1, 2 * HIDDEN).T @ d_scores.reshape(-1, k)
        grads["inputs"], grads["within"] = _lstm_back(signs, w["inputs"], w["within"], kept, into[:, :, :HIDDEN])
        grads["inputs_back"], grads["within_back"] = _lstm_back(
            signs[::-1], w["inputs_back"], w["within_back"], kept_back, into[::-1, :, HIDDEN:]
        )
        rate = 0.03 * (1 - step / (TRAIN_ROUNDS + 1)) + 0.001
        for name, g in grads.items():
            first[name] = 0.9 * first[name] + 0.1 * g
            second[name] = 0.99 * second[name] + 0.01 * g**2
            update = (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
            w[name] = (w[name] - rate * update).astype(np.float32)
    return w


def label_scores(w: dict[str, np.ndarray], signs: np.ndarray) -> np.ndarray:
    """Scores of each label (time, window, label) from both directions.

    Works in place on twice the hidden states, since a sigmoid is half a tanh plus a half.
    """
    steps, n = signs.shape
    scores = np.empty((steps, n, len(LABELS)), np.float32)
    scores[:] = w["bias"]
    scale = np.repeat(np.float32([0.5, 0.5, 0.5, 1]), HIDDEN)
    for way, order, out in (("", range(steps), w["out"][:HIDDEN]), ("_back", range(steps)[::-1], w["out"][HIDDEN:])):
        inputs, within, out = w["inputs" + way] * scale, (w["within" + way] * scale / 2).T.copy(), out / 2
        h, c = np.zeros((2, HIDDEN, n), np.float32)
        gates = np.empty((4 * HIDDEN, n), np.float32)
        i, f, o, g = gates.reshape(4, HIDDEN, n)
        for t in order:
            np.matmul(within, h, out=gates)
            gates += inputs[signs[t]].T
            np.tanh(gates, out=gates)
            gates[: 3 * HIDDEN] += 1
            c *= f
            i *= g
            c += i
            c *= 0.5
            np.tanh(c, out=h)
            h *= o
            scores[t] += h.T @ out
    return scores


def best_labels(moves: np.ndarray, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Best labels by Viterbi of stretches that stand behind each other in ``scores`` (time, label)."""
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
    # So many stretches, the longest first, reach each step.
    reach = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    came = np.zeros(scores.shape, np.int8)
    best = scores[starts].astype(float)
    for t in range(1, lengths[0]):
        n = reach[t]
        at = starts[:n] + t
        options = best[:n, :, None] + moves
        came[at] = options.argmax(axis=1)
        best[:n] = options.max(axis=1) + scores[at]
    labels, now = np.empty(len(scores), np.int8), best.argmax(axis=1)
    labels[starts + lengths - 1] = now
    for t in range(lengths[0] - 1, 0, -1):
        n = reach[t]
        at = starts[:n] + t
        now[:n] = came[at, now[:n]]
        labels[at - 1] = now[:n]
    return labels


def decode(w: dict[str, np.ndarray], signs: np.ndarray) -> np.ndarray:
    """Best labels (time, window) of windows that have nothing to do with each other."""
    steps, n = signs.shape
    scores = label_scores(w, signs).transpose(1, 0, 2).reshape(steps * n, -1)
    return best_labels(w["moves"], scores, np.full(n, steps)).reshape(n, steps).T


def character_scores(w: dict[str, np.ndarray], signs: np.ndarray) -> np.ndarray:
    """Label scores of each character (time, label), over all windows that hold it."""
    n = -(-len(signs) // STEP)
    padded = np.full((n + 1) * STEP, _OWN_CLASS.index("\n"))
    padded[: len(signs)] = signs
    rise = (np.arange(OVERLAP, dtype=np.float32) + 0.5) / OVERLAP
    weight = np.concatenate([rise, np.ones(WINDOW - 2 * OVERLAP, np.float32), rise[::-1]])
    scores = np.zeros((n + 1, STEP, len(LABELS)), np.float32)
    for k in range(0, n, LANES):
        some = np.arange(k, min(n, k + LANES))
        each = label_scores(w, padded[some * STEP + np.arange(WINDOW)[:, None]]) * weight[:, None, None]
        each = each.transpose(1, 0, 2)
        scores[some] += each[:, :STEP]
        scores[some + 1, :OVERLAP] += each[:, STEP:]
    return scores.reshape(-1, len(LABELS))[: len(signs)]


def joint_labels(moves: np.ndarray, scores: np.ndarray, between: np.ndarray) -> np.ndarray:
    """Best labels of texts that stand behind each other, with 0 wherever ``between`` holds.

    A span must win back what the transitions into and out of it cost. Places that are in no
    run of characters that could do so hold label 0, and the stretches between them are
    decoded apart, with the same result as one pass over everything.
    """
    none, stay = float(moves[0, 0]), float(moves[1:, 1:].max())
    toll = stay + none - float(moves[0, 1:].max()) - float(moves[1:, 0].max())
    won = (functools.reduce(np.maximum, scores.T[1:]) - scores[:, 0]).astype(float) + stay - none
    won[between] = -1000
    sums = np.cumsum(won)
    best = np.maximum.accumulate(sums[::-1])[::-1] - np.minimum.accumulate(np.append(0, sums[:-1]))
    open_ = np.flatnonzero((best > toll - 0.01) & ~between)
    labels = np.zeros(len(scores), np.int8)
    if len(open_):
        # A place with label 0 on either side belongs to each stretch.
        near = np.zeros((2, len(scores)), bool)
        near[0, open_] = near[1, np.concatenate([open_ - 1, open_, open_ + 1])] = True
        at = np.flatnonzero(near[1])
        held = scores[at]
        held[~near[0, at], 1:] = -1e6
        cuts = np.flatnonzero(np.diff(at, prepend=-2) > 1)
        labels[at] = best_labels(moves, held, np.diff(cuts, append=len(at)))
    return labels


def model_spans(w: dict[str, np.ndarray], texts: list[str]) -> list[list[Span]]:
    """Spans that the model finds in each text."""
    # Texts stand behind each other, apart by as many line ends as windows overlap.
    gap = "\n" * OVERLAP
    flat = gap + gap.join(texts) + gap
    codes = np.frombuffer(flat.encode("utf-32-le"), "<u4")
    signs = _classes()[np.minimum(codes, 128)]
    starts = np.cumsum([OVERLAP, *[len(t) + OVERLAP for t in texts]])
    between = np.zeros(len(signs), bool)
    between[(starts[:, None] - 1 - np.arange(OVERLAP)).ravel()] = True
    labels = joint_labels(w["moves"], character_scores(w, signs), between)
    edges = np.flatnonzero(np.diff(labels, prepend=0, append=0))
    found: list[list[Span]] = [[] for _ in texts]
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        kind = LABELS[labels[a]]
        digits = int((signs[a:b] == DIGIT).sum())
        if kind in WORDED:
            whole = digits > 0 if kind == "address" else digits == 0 and flat[a].isupper()
        else:
            whole = "@" in flat[a:b] or digits >= SHORTEST
        if kind and b - a >= SHORTEST and whole:
            k = int(np.searchsorted(starts, a, side="right")) - 1
            start, end = a - int(starts[k]), b - int(starts[k])
            part = texts[k][start:end]
            start += len(part) - len(part.lstrip(_EDGES))
            end -= len(part) - len(part.rstrip(_EDGES + "("))
            digits = re.sub("[^0-9]", "", texts[k][start:end])
            # The model can't do sums: what it takes for a card must pass the test too.
            if end > start and (kind != "card" or 13 <= len(digits) <= 19 and luhn(digits)):
                found[k].append((kind, start, end))
    return found


def all_spans(w: dict[str, np.ndarray], texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """Per text the spans of the patterns, and these with what the model adds."""
    out = []
    for text, more in zip(texts, model_spans(w, texts)):
        base = pattern_spans(text)
        new = [s for s in more if all(s[2] <= b[1] or s[1] >= b[2] for b in base)]
        out.append((base, sorted(base + new, key=lambda s: (LABELS.index(s[0]), s[1]))))
    return out


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each pattern, their digest, and all spans."""
    w = trained()
    names = ["doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            rows = []
            for doc_id, (base, spans) in zip(part["doc_id"].to_pylist(), all_spans(w, part["text"].to_pylist())):
                counts = [sum(s[0] == k for s in base) for k in KINDS]
                digest = hashlib.sha256(written(base).encode()).hexdigest()
                rows.append((doc_id, *counts, digest, written(spans)))
            kinds = [pa.int64()] * 5 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    counted = ", ".join(f"n_{k} long" for k in KINDS)
    return texts.mapInArrow(run, f"doc_id long, {counted}, base_sha256 string, spans string")


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span, or run of overlapping spans, replaced by its kind in brackets."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def masked(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with personal data in ``text`` replaced; nulls stay null."""
    w = trained()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            texts = part["text"].to_pylist()
            found = all_spans(w, [t or "" for t in texts])
            new = [None if t is None else mask(t, spans) for t, (_, spans) in zip(texts, found)]
            at = part.schema.get_field_index("text")
            yield part.set_column(at, "text", pa.array(new, part.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
