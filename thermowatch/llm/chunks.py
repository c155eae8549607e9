"""Encode many texts by their words: each distinct word of a batch is encoded once.

Tokenizers work within words, so the ids of a text are the ids of its chunks
in order, a chunk being a space with the word after it. Natural text repeats
its words; encoding the distinct ones and looking up the rest is many times
faster than encoding whole texts, with the same ids.
"""

from __future__ import annotations

import sys
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once, and entries of a task's word table.
SLICE_BYTES = 2 << 20
MAX_WORDS = 200_000


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A column, or the field of that name in a struct column ``row``."""
    return batch[name] if name in batch.schema.names else pc.struct_field(batch["row"], name)


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``SLICE_BYTES`` of text, one row at least."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(column(batch, text)), 0), dtype=np.int64))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield batch.slice(start, end - start)
        start = end


def packed_ids(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class WordTable:
    """Ids of the chunks seen so far; ``encode`` gives the ids of a list of new ones."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode = encode
        self.known: dict[str, bytes] = {}

    def lookup(self, chunks: list[str]) -> list[bytes]:
        if len(self.known) > MAX_WORDS:
            # Only words that come up again are worth their place.
            self.known = {c: self.known[c] for c in chunks if c in self.known}
        known = self.known
        new = [c for c in chunks if c not in known]
        if new:
            known.update(zip(new, self.encode(new)))
        return [known[c] for c in chunks]

    def ids(
        self, texts: pa.Array, whole: Callable[[list[str]], Iterator[list[str]]], odd: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` in one array, and where each text's ids end.

        A text is cut before every single space. Texts that match the pattern
        ``odd`` can't be cut so; ``whole`` gives their chunks instead.
        """
        plain = pc.invert(pc.match_substring_regex(texts, odd))
        if not pc.all(plain).as_py():
            plain = np.asarray(plain)
            chosen = pc.if_else(pa.array(plain), texts, "")
            cut = list(whole(texts.filter(pa.array(~plain)).to_pylist()))
            parts, sizes = self._spaced(chosen)
            rest = iter(cut)
            pieces, at = [], 0
            for ok, n in zip(plain.tolist(), sizes.tolist()):
                pieces.append(parts[at : at + n] if ok else np.frombuffer(b"".join(self.lookup(next(rest))), "<u4"))
                at += n
            ends = np.cumsum([len(p) for p in pieces])
            return np.concatenate(pieces), ends
        flat, sizes = self._spaced(texts)
        return flat, np.cumsum(sizes)

    def _spaced(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts cut at each space, and how many each text has."""
        words = pc.split_pattern(texts, " ")
        starts = np.asarray(words.offsets)
        first = starts[:-1] - starts[0]
        coded = words.flatten().dictionary_encode()
        codes = np.asarray(coded.indices).astype(np.int64)
        vocabulary = coded.dictionary.to_pylist()
        # The first word of a text has no space before it, so it is another chunk.
        heads, head_codes = np.unique(codes[first], return_inverse=True)
        codes[first] = len(vocabulary) + head_codes
        found = self.lookup([" " + w for w in vocabulary] + [vocabulary[h] for h in heads])
        table = np.frombuffer(b"".join(found), "<u4")
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        begins = np.cumsum(lengths) - lengths
        each = lengths[codes]
        ends = np.cumsum(each)
        total = int(ends[-1]) if len(ends) else 0
        flat = table[np.repeat(begins[codes] - (ends - each), each) + np.arange(total)]
        sums = np.concatenate([[0], ends])
        bounds = starts - starts[0]
        return flat, sums[bounds[1:]] - sums[bounds[:-1]]
