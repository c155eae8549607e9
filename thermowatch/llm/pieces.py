"""SentencePiece encoding and decoding of merge-type vocabularies.

``MergeEncoder`` starts from single characters and keeps an agenda of adjacent
pairs that form a vocabulary piece, best score first and leftmost among equals. It
merges the first pair, puts the new neighbours on the agenda and goes on until
nothing is left. Characters without a piece become their UTF-8 bytes. ``merge`` does
so for one word. ``merge_all`` keeps the agendas of many words in one array and merges
the first pair of each at once.

Every distinct word is checked against the sentencepiece library when it is first
met. Where the two differ, the library's ids count and the log says so.

A null text counts as an empty one, whose ids are begin and end.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import logging
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermowatch.llm.chunks import WordTable, packed_ids, slices

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Characters of the words that are merged at once, and of the longest word among them.
CELLS, LONG_WORD = 200_000, 100
#: The place of a pair that forms no piece, and the symbol behind the end of a word.
NEVER, FILL = 1 << 30, -1
LOG = logging.getLogger(__name__)


class MergeEncoder:
    """Encoder and decoder for one model file whose normaliser leaves text as it is."""

    def __init__(self, path: str):
        import sentencepiece

        self.library = library = sentencepiece.SentencePieceProcessor(model_file=path)
        n = library.get_piece_size()
        self.begin, self.end = library.bos_id(), library.eos_id()
        self.pieces: dict[str, tuple[int, float]] = {}
        self.byte_ids = [0] * 256
        self.surface: list[bytes] = []
        for i in range(n):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.surface.append(bytes([int(piece[3:5], 16)]))
            elif library.is_control(i) or library.is_unknown(i):
                self.surface.append(b"")
            else:
                self.pieces[piece] = (i, library.get_score(i))
                self.surface.append(piece.replace(SPACE, " ").encode())

        self._tables()

    def _tables(self) -> None:
        """The pairs of symbols that form a piece, sorted, each with the place of its piece by score."""
        count = self.library.get_piece_size()
        by_score = sorted(self.pieces.items(), key=lambda p: -p[1][1])
        # Symbols without a piece are negative, and so is what fills up short words.
        kind = np.int32 if count < 1 << 15 else np.int64
        self.symbol = -2 - np.arange(0x110000, dtype=kind)
        for piece, (i, _) in by_score:
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        places: dict[int, int] = {}
        for place, (piece, _) in enumerate(by_score):
            for k in range(1, len(piece)):
                a, b = self.pieces.get(piece[:k]), self.pieces.get(piece[k:])
                if a and b:
                    places[a[0] * count + b[0]] = place
        self.id_of_place = np.array([i for _, (i, _) in by_score], kind)
        self.pairs = np.array(sorted(places), kind)
        self.places = np.array([places[k] for k in self.pairs.tolist()], np.int32)

    def _place(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Place on the agenda of symbols side by side; ``NEVER`` if they form no piece."""
        key = np.where((a >= 0) & (b >= 0), a * a.dtype.type(len(self.surface)) + b, a.dtype.type(-1))
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.places[at], np.int32(NEVER))

    def merge_all(self, words: list[str]) -> list[list[int]]:
        """Ids of many words, as ``merge`` gives them."""
        found: list[list[int]] = [[]] * len(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(sizes, kind="stable")
        at = 0
        while at < len(order):
            # Words of like length, as many as make up a table of a handy size.
            some = order[at : at + max(1, CELLS // max(1, int(sizes[order[at]])))]
            some = some[sizes[some] <= sizes[some[0]] + 4]
            at += len(some)
            longest = int(sizes[some[-1]])
            codes = np.frombuffer("".join([words[k] for k in some]).encode("utf-32-le"), "<u4")
            if longest > LONG_WORD:
                for k in some:
                    found[k] = self.merge(words[k])
                continue
            symbols = np.full((len(some), longest), FILL, self.symbol.dtype)
            symbols[np.arange(longest) < sizes[some][:, None]] = self.symbol[codes]
            self._merge_table(symbols, some, found)
        return found

    def _ids(self, symbols: list[int]) -> list[int]:
        """Ids of merged symbols: without filling, and with bytes for characters without a piece."""
        if symbols and symbols[-1] == FILL:
            symbols = symbols[: symbols.index(FILL)]
        if not symbols or min(symbols) >= 0:
            return symbols
        return [i for s in symbols for i in ([s] if s >= 0 else [self.byte_ids[b] for b in chr(-2 - s).encode()])]

    def _merge_table(self, symbols: np.ndarray, owner: np.ndarray, found: list[list[int]]) -> None:
        """Merge the rows of ``symbols``, filled up with ``FILL``, and note the ids of each in ``found``."""
        agenda = self._place(symbols[:, :-1], symbols[:, 1:])
        while len(symbols):
            first = agenda.argmin(axis=1) if agenda.shape[1] else np.zeros(len(symbols), int)
            row = np.arange(len(symbols))
            place = agenda[row, first] if agenda.shape[1] else np.full(len(symbols), NEVER)
            done = place == NEVER
            for k, ids in zip(owner[done].tolist(), symbols[done].tolist()):
                found[k] = self._ids(ids)
            if done.all():
                return
            symbols, agenda, owner, first, place = (x[~done] for x in (symbols, agenda, owner, first, place))
            row = np.arange(len(symbols))
            symbols[row, first] = self.id_of_place[place]
            # Close the gap that the merged symbol leaves, and look at its new neighbours.
            column = np.arange(symbols.shape[1] - 1)
            symbols = np.take_along_axis(symbols, column + (column > first[:, None]), 1)
            column = column[:-1]
            agenda = np.take_along_axis(agenda, column + (column >= first[:, None]), 1)
            for left in (first - 1, first):
                inside = (left >= 0) & (left < agenda.shape[1])
                r, c = row[inside], left[inside]
                agenda[r, c] = self._place(symbols[r, c], symbols[r, c + 1])

    def merge(self, word: str) -> list[int]:
        """Ids of one chunk, in which spaces are written as ``SPACE``."""
        pieces = self.pieces
        symbols: list[str | None] = list(word)
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda: list[tuple[float, int, int, str]] = []

        def propose(left: int, right: int) -> None:
            pair = symbols[left] + symbols[right]
            if pair in pieces:
                heapq.heappush(agenda, (-pieces[pair][1], left, right, pair))

        for k in range(n - 1):
            propose(k, k + 1)
        while agenda:
            _, left, right, pair = heapq.heappop(agenda)
            a, b = symbols[left], symbols[right]
            if a is None or b is None or after[left] != right or a + b != pair:
                continue  # one of the two has merged with another since
            symbols[left], symbols[right] = pair, None
            after[left] = after[right]
            if after[left] < n:
                before[after[left]] = left
                propose(left, after[left])
            if before[left] >= 0:
                propose(before[left], left)
        ids = []
        for s in symbols:
            if s is not None:
                found = pieces.get(s)
                ids.extend([found[0]] if found else [self.byte_ids[b] for b in s.encode()])
        return ids

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Ids of chunks that begin with a space, each checked against the library."""
        found = self.merge_all([c.replace(" ", SPACE) for c in chunks])
        # The library puts the first space there itself.
        expected = self.library.encode([c[1:] for c in chunks], num_threads=1)
        differ = [k for k, c in enumerate(chunks) if found[k] != expected[k] and c != " "]
        for k in differ:
            found[k] = expected[k]
        if differ:
            LOG.warning("%d words differ from the library, such as %r", len(differ), chunks[differ[0]])
        return [packed_ids(ids) for ids in found]

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the space that encoding puts first."""
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


@functools.lru_cache(maxsize=1)
def _encoder(path: str) -> tuple[MergeEncoder, WordTable]:
    """Kept by the Python worker, so that later tasks know the words of earlier ones."""
    encoder = MergeEncoder(path)
    return encoder, WordTable(encoder.encode_chunks)


def chunks_of(text: str) -> list[str]:
    """A text that begins with a space, cut before each run of spaces."""
    return re.findall(r" +[^ ]*", text)


def encode_batch(table: WordTable, encoder: MergeEncoder, texts: pa.Array) -> list[np.ndarray]:
    """Ids of each text, with begin and end ids."""
    import pyarrow.compute as pc

    # A written "lower one eighth block" is the model's sign for a space.
    filled = pc.replace_substring(texts, SPACE, " ")
    spaced = pc.binary_join_element_wise("", filled, " ")
    flat, ends = table.ids(spaced, lambda odd: map(chunks_of, odd), "  | $")
    out, at = [], 0
    for end, text in zip(ends.tolist(), np.asarray(pc.binary_length(filled)).tolist()):
        own = flat[at:end] if text else flat[:0]
        out.append(np.concatenate([[encoder.begin], own, [encoder.end]]).astype("<u4"))
        at = end
    return out


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: doc_id, its ids and the text that they decode to.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR of the
    Python process that runs the task.
    """
    return _encoded(docs, tokenizer_dir, digest=False)


def encode_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """As ``encode_texts``, with SHA-256 digests in place of ids and texts."""
    return _encoded(docs, tokenizer_dir, digest=True)


def _encoded(docs: DataFrame, tokenizer_dir: str | None, digest: bool) -> DataFrame:
    if digest:
        names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string()]
        schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    else:
        names, kinds = ["doc_id", "ids", "decoded"], [pa.int64(), pa.list_(pa.int32()), pa.string()]
        schema = "doc_id long, ids array<int>, decoded string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
        encoder, table = _encoder(os.path.join(folder, MODEL_FILE))
        for part in (p for batch in batches for p in slices(batch, "text")):
            rows = []
            for doc_id, ids in zip(part["doc_id"].to_pylist(), encode_batch(table, encoder, part["text"])):
                text = encoder.decode(ids.tolist())
                if digest:
                    hashed = hashlib.sha256(ids.data).hexdigest()
                    rows.append((doc_id, len(ids), hashed, hashlib.sha256(text.encode()).hexdigest()))
                else:
                    rows.append((doc_id, ids.astype("int32"), text))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, schema)
