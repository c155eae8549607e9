"""Pack documents into training sequences of a fixed number of tokens.

1. ``token_pieces`` tokenizes every text, ends it with a separator id and cuts
   what is longer than a sequence. The first piece of a cut text takes the
   remainder, the others fill a sequence each.
2. ``plan_sequences`` packs the *histogram* of piece lengths. There are at
   most as many lengths as tokens in a sequence, so this stays small however
   large the corpus is, and it treats each piece all the same. First comes the
   dominance reduction: a piece is fixed for good with its partner where no other
   choice can save a sequence. The rest is packed best-fit, longest first.
3. ``pack`` numbers the pieces of each length and looks up their places.

A null text counts as an empty one: one piece with just the separator.
"""

from __future__ import annotations

import base64
import functools
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermowatch.llm.chunks import WordTable, packed_ids, slices
from thermowatch.llm.tables import saved

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
#: The same vocabulary as ranks, and how its tokenizer splits a text before it merges bytes.
RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Numbering runs in at least this many groups, so that a common length is no single task's.
RANK_GROUPS = 4096

_BLANK = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
#: A space between two blanks, or between a blank and the end, belongs to a longer run.
ODD_SPACES = f"{_BLANK} ({_BLANK}|$)"


@functools.lru_cache(maxsize=1)
def _word_table(tokenizer_dir: str | None) -> WordTable:
    """Kept by the Python worker, so that later tasks know the words of earlier ones."""
    import tiktoken
    from tokenizers import Tokenizer

    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, TOKENIZER_FILE))
    with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(chunks: list[str]) -> list[bytes]:
        # Ranks give the same ids several times faster, but don't know the special tokens.
        return [
            packed_ids(tokenizer.encode(c, add_special_tokens=False).ids if "<|" in c else fast.encode_ordinary(c))
            for c in chunks
        ]

    return WordTable(encode)


def token_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None, size: int = SEQUENCE_TOKENS
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length and the CRC-32 of its ids.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR of the
    Python process that runs the task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        table = _word_table(tokenizer_dir)
        whole = lambda texts: ([t] for t in texts)
        for part in (p for batch in batches for p in slices(batch, "text")):
            ids, ends = table.ids(part["text"], whole, ODD_SPACES)
            rows: list[tuple] = []
            begin = 0
            for doc_id, end in zip(part["doc_id"].to_pylist(), ends.tolist()):
                own = np.append(ids[begin:end], np.uint32(SEPARATOR_ID)).astype("<u4", copy=False)
                begin = end
                cuts = [0, *range(len(own) % size or size, len(own) + 1, size)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc_id, k, a, b - a, zlib.crc32(own[a:b].data)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names
            )

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def fix_dominant(counts: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Take out of ``counts`` the sets that some best packing holds.

    For the longest piece left, and the longest partner that fits: the pair is
    fixed if it fills the sequence, or if no two pieces would fit instead of the
    partner. A piece that nothing fits with stays alone. Returns (number of
    sequences, their lengths).
    """
    fixed = []
    lengths = sorted(counts)
    for long in reversed(list(lengths)):
        while counts.get(long):
            own = counts[long]
            smallest = lengths[0]
            if long + smallest > size or sum(counts.values()) == 1:
                fixed.append((own, (long,)))
                used = {long: own}
            else:
                k = bisect_left(lengths, size - long + 1) - 1
                if lengths[k] == long and own == 1:
                    k -= 1
                if k < 0:
                    break
                partner = lengths[k]
                second = smallest if counts[smallest] > 1 else (lengths[1:2] or [size])[0]
                if long + partner != size and long + smallest + second <= size:
                    break
                n = own // 2 if partner == long else min(own, counts[partner])
                fixed.append((n, (long, partner)))
                used = {long: 2 * n} if partner == long else {long: n, partner: n}
            for length, n in used.items():
                counts[length] -= n
                if not counts[length]:
                    del counts[length]
                    lengths.remove(length)
    return fixed


def best_fit(counts: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Best-fit packing, longest first, of equal sequences at once."""
    room: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    rooms: list[int] = []

    def put(free: int, n: int, held: tuple[int, ...]) -> None:
        if free not in room:
            room[free] = []
            insort(rooms, free)
        room[free].append((n, held))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            k = bisect_left(rooms, length)
            if k < len(rooms):
                free = rooms[k]
                n, held = room[free].pop()
                if n > left:
                    room[free].append((n - left, held))
                    n = left
                if not room[free]:
                    del room[free], rooms[k]
                put(free - length, n, (*held, length))
            else:
                each = min(left, size // length)
                n = left // each
                put(size - each * length, n, (length,) * each)
                n *= each
            left -= n
    return [x for free in rooms for x in room[free]]


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """Places for ``counts`` pieces of each length.

    Row: the pieces of ``length`` numbered ``first`` and up go to ``offset`` of the
    sequences ``sequence`` and up, one each.
    """
    left = dict(counts)
    groups = fix_dominant(left, size) + best_fit(left, size)
    rows, given, sequence = [], dict.fromkeys(counts, 0), 0
    for n, lengths in groups:
        offset = 0
        for length in lengths:
            rows.append((length, given[length], sequence, offset))
            given[length] += n
            offset += length
        sequence += n
    places = pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"], dtype="int64")
    return places.sort_values(["length", "first"], ignore_index=True)


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces; other columns stay."""
    pieces = saved(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = plan_sequences(counts, size)

    # Number the pieces of a length: in each of its groups, after those of earlier groups.
    share = max(1, sum(counts.values()) // RANK_GROUPS)
    groups = F.lit(1)
    if common := {k: -(-n // share) for k, n in counts.items() if n > share}:
        table = F.create_map(*[F.lit(x) for pair in common.items() for x in pair])
        groups = F.coalesce(table[F.col("length")], F.lit(1))
    group = F.pmod(F.xxhash64("doc_id", "piece", "start"), groups).cast("int")
    grouped = pieces.withColumn("_group", group)
    sizes = grouped.groupBy("length", "_group").count().toPandas().sort_values(["length", "_group"])
    sizes["before"] = sizes.groupby("length")["count"].cumsum() - sizes["count"]
    before = sizes.set_index(["length", "_group"])["before"].sort_index()
    order = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32")
    numbered = grouped.withColumn("_rank", F.row_number().over(order) - 1)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # One sorted key of (length, number) finds the place that covers a piece.
        step = max(counts.values(), default=0) + 1
        keys = (places["length"] * step + places["first"]).to_numpy()
        for frame in frames:
            at = pd.MultiIndex.from_frame(frame[["length", "_group"]])
            rank = frame["_rank"].to_numpy() + before.reindex(at).to_numpy()
            found = np.searchsorted(keys, frame["length"].to_numpy() * step + rank, side="right") - 1
            own = places.iloc[found]
            frame["sequence_id"] = own["sequence"].to_numpy() + rank - own["first"].to_numpy()
            frame["offset"] = own["offset"].to_numpy()
            yield frame.drop(columns=["_group", "_rank"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema]
    return numbered.mapInPandas(place, ", ".join([*fields, "sequence_id long", "offset long"]))
