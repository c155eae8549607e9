"""Join of documents whose sets of word shingles are similar, as components.

1. Documents with equal sets are one: the smallest id stands for all.
2. Two min-hash bands bring likely partners together. In each group a signature
   tree (``signatures``) finds the similar pairs. A large group is dealt out in
   parts, and two of its documents go to every part, so the parts link up.
3. What the bands missed is found exactly. Two similar sets share one of
   their rarest tokens: with the tokens of a set in any fixed order, one
   of the first ``|x| - ceil(s |x|) + 1``, s being the least similarity. The order is by how common a token is, so
   passages that many documents share come last. Where such a token
   joins documents that aren't linked yet, one of them is compared with the others. What
   is still open then meets in signature trees too, in groups of bounded size, so that
   only pairs that may be similar ever become rows.

Every text is read whole. Sets of shingles leave a task only for documents that have
a likely partner. A null text, or one without words, has no shingles and no links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermowatch.llm.chunks import slices
from thermowatch.llm.components import components
from thermowatch.llm.signatures import BITS, PERCENT, SignatureTree, link, may_be_similar, parities, signature, similar
from thermowatch.llm.tables import packed_row, saved

#: Bins of the table of token counts, and bits of the filters for documents.
COUNT_BITS = 16
FILTER_BITS = 1 << 24
GROUP_DOCS = 1000
#: Documents that share a token are compared pair by pair up to this number, and in trees beyond.
FEW_DOCS = 16
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; fewer than ``size`` words are one shingle."""
    lowered = pc.ascii_lower(pc.fill_null(texts, ""))
    cut = pc.ascii_split_whitespace(lowered)
    coded = cut.flatten().dictionary_encode()
    vocabulary = coded.dictionary.to_numpy(zero_copy_only=False).astype(object)
    hashes = pd.util.hash_array(vocabulary, categorize=False) if len(vocabulary) else np.zeros(0, np.uint64)
    codes = np.asarray(coded.indices)
    words, real = hashes[codes], (vocabulary != "")[codes] if len(codes) else np.zeros(0, bool)
    bounds = np.asarray(cut.offsets)
    bounds = np.concatenate([[0], np.cumsum(real)])[bounds - bounds[0]]
    words = words[real]
    with np.errstate(over="ignore"):
        n = max(0, len(words) - size + 1)
        mixed = np.zeros(n, np.uint64)
        for k in range(size):
            mixed = _mix(mixed * FACTORS[0] + words[k : k + n])
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= size:
                yield np.unique(mixed[a : b - size + 1])
            elif b > a:
                whole = np.zeros(1, np.uint64)
                for w in words[a:b]:
                    whole = _mix(whole * FACTORS[1] + w)
                yield whole
            else:
                yield mixed[:0]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * FACTORS[3]
    return x ^ (x >> np.uint64(29))


def _slot(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)).cast("int")


def _token_slot(column: str) -> Column:
    return F.col(column).bitwiseAND(FILTER_BITS - 1).cast("int")


def _filter_of(rows: DataFrame, slot: Column) -> np.ndarray:
    """A bitmap of fixed size in which the bits of all slots are set."""
    slot = rows.select(slot.alias("s"))
    words = slot.groupBy(F.shiftright("s", 5).alias("w")).agg(
        F.bit_or(F.expr("shiftleft(1L, s & 31)")).alias("bits")
    )
    table, found = np.zeros(FILTER_BITS // 32, np.uint32), words.toPandas()
    table[found["w"].to_numpy(int)] = found["bits"].to_numpy("int64").astype(np.uint32)
    return table


def _passes(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (table[slots >> 5] >> (slots & 31).astype(np.uint32)) & 1 == 1


def _profiles(docs: DataFrame, size: int) -> DataFrame:
    """Per document its number of shingles, a fingerprint of the set and two band keys.

    Each task adds one row with its counts of tokens by bin and no doc_id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for part in (p for batch in batches for p in slices(batch, "text")):
            rows, sets = np.zeros((len(part), 5), np.uint64), []
            with np.errstate(over="ignore"):
                for row, s in zip(rows, shingle_sets(part["text"], size)):
                    row[0] = len(s)
                    if len(s):
                        sets.append(s)
                        row[1], row[2] = s.sum(), _mix(s * FACTORS[2]).sum()
                        low = [(s * f).min() for f in FACTORS]
                        row[3:] = _mix(np.array([low[0] * FACTORS[1] + low[1], low[2] * FACTORS[1] + low[3]]))
            if sets:
                bins = (np.concatenate(sets) >> np.uint64(64 - COUNT_BITS)).astype(np.int64)
                counts += np.bincount(bins, minlength=len(counts))
            columns = [pa.array(c) for c in rows.view(np.int64).T]
            yield _batch([part["doc_id"], *columns, pa.nulls(len(part), pa.list_(pa.int64()))])
        none = [pa.nulls(1, pa.int64())] * 6
        yield _batch([*none, pa.array([counts], pa.list_(pa.int64()))])

    names = ["doc_id", "n_shingles", "sum1", "sum2", "band1", "band2", "counts"]
    _batch = lambda columns: pa.RecordBatch.from_arrays(columns, names=names)
    kinds = ", ".join(f"{c} long" for c in names[:-1])
    return docs.mapInArrow(run, f"{kinds}, counts array<long>")


def _sets(
    docs: DataFrame,
    size: int,
    percent: int,
    wanted: np.ndarray,
    places: np.ndarray | None,
    form: Callable[[np.ndarray], bytes] = np.ndarray.tobytes,
) -> DataFrame:
    """Sets of the wanted documents, written by ``form``, and, with ``places``, the rarest tokens of all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            chosen = _passes(wanted, np.asarray(part["slot"]))
            if places is None:
                part, chosen = part.filter(pa.array(chosen)), chosen[chosen]
            sets, rare = [], []
            for take, s in zip(chosen.tolist(), shingle_sets(part["text"], size)):
                sets.append(form(s) if take else None)
                if places is not None and len(s):
                    first = len(s) - -(-percent * len(s) // 100) + 1
                    # The place of a token's bin, then the token: another name for the same token.
                    named = places[(s >> np.uint64(64 - COUNT_BITS)).astype(np.int64)] | (s & LOW)
                    rare.append(np.partition(named, first - 1)[:first].view(np.int64))
                else:
                    rare.append(None)
            columns = [part["doc_id"], pa.array(sets, pa.binary()), pa.array(rare, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "tokens", "rare"])

    LOW = np.uint64((1 << (64 - COUNT_BITS)) - 1)
    return docs.withColumn("slot", _slot("doc_id")).mapInArrow(
        run, "doc_id long, tokens binary, rare array<long>"
    )


def _banded(firsts: DataFrame) -> DataFrame:
    """doc_id, band and part for documents that share a band key with another.

    Where both bands of a document have the same members, one of them will do.
    """
    bands = firsts.select("doc_id", F.explode(F.array("band1", "band2")).alias("band"))
    groups = bands.groupBy("band").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high")
    )
    parts = F.ceil(F.col("n") / GROUP_DOCS).cast("int")
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    own = F.array(F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
    return (
        bands.join(groups.where("n > 1").withColumn("parts", parts), "band")
        .groupBy("doc_id", "n", "low", "high", "parts")
        .agg(F.min("band").alias("band"))
        .withColumn("part", F.explode(F.when(F.col("doc_id").isin(F.col("low"), F.col("high")), everywhere).otherwise(own)))
        .select("doc_id", "band", "part")
    )


def _link_group(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    rows = rows.sort_values("doc_id", ignore_index=True)
    root = link([np.frombuffer(t, np.uint64) for t in rows["tokens"]], percent)
    ids = rows["doc_id"].to_numpy()
    linked = root != np.arange(len(ids))
    return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})


def similar_groups(docs: DataFrame, size: int = 4, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    Sets of ``size``-word shingles link if 100 * intersection >= ``percent`` * union.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    profiles = saved(_profiles(docs, size), "profiles")
    rows = profiles.where("counts is null").drop("counts")
    key = ["sum1", "sum2", "n_shingles"]
    firsts = rows.where("n_shingles > 0").groupBy(*key).agg(
        *[F.min(c).alias(c) for c in ("doc_id", "band1", "band2")]
    )
    firsts = saved(firsts, "firsts")
    banded = saved(_banded(firsts), "banded")

    binned = profiles.where("counts is not null").select(F.posexplode("counts").alias("bin", "n"))
    often = binned.groupBy("bin").agg(F.sum("n").alias("n")).toPandas()
    places = np.zeros(1 << COUNT_BITS, np.uint64)
    by_count = often.sort_values(["n", "bin"])["bin"].to_numpy(int)
    places[by_count] = np.arange(len(by_count), dtype=np.uint64) << np.uint64(64 - COUNT_BITS)

    sets = saved(_sets(docs, size, percent, _filter_of(banded, _slot("doc_id")), places), "sets")
    grouped = banded.join(sets.select("doc_id", "tokens"), "doc_id")
    found = grouped.groupBy("band", "part").applyInPandas(
        lambda rows: _link_group(rows, percent), "a long, b long"
    )
    links = saved(found, "links")

    known = components(links)
    label = F.coalesce("component", "doc_id")
    labels = (
        firsts.select("doc_id", "n_shingles")
        .join(known.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", label.alias("label"))
    )
    rare = sets.select("doc_id", "rare")
    shared = (
        labels.join(rare, "doc_id")
        .select("label", F.explode("rare").alias("token"))
        .groupBy("token")
        .agg(F.min("label").alias("low"), F.max("label").alias("high"))
        .where("low < high")
    )
    shared = saved(shared.select("token"), "tokens")
    left = _with_tokens(rare, _filter_of(shared, _token_slot("token"))).join(shared, "token")
    left = saved(left.join(labels, "doc_id"), "open")
    if not left.isEmpty():
        open_docs = _filter_of(left.select("doc_id").distinct(), _slot("doc_id"))
        bitmaps = saved(_sets(docs, size, percent, open_docs, None, _marks).drop("rare"), "bitmaps")
        one = F.min(F.struct("doc_id", "n_shingles", "label")).alias("one")
        probes = left.groupBy("token").agg(one).select("token", "one.*")
        # Bitmaps are far smaller than sets and rule out nearly all pairs.
        probed = _passing(_pairs_of(left, probes, percent), bitmaps, _probe, percent)
        for find in (lambda: probed, lambda: _open_pairs(left, bitmaps, percent)):
            pairs = saved(find(), "pairs")
            if pairs.isEmpty():
                continue
            ids = _filter_of(pairs.select("doc_id").union(pairs.select("other")).distinct(), _slot("doc_id"))
            again = saved(_sets(docs, size, percent, ids, None).drop("rare"), "sets")
            links = saved(links.union(_passing(pairs, again, similar, percent)), "links")
            known = components(links)
            renamed = known.withColumnRenamed("node", "doc_id")
            left = left.drop("label").join(renamed, "doc_id", "left").withColumn("label", label).drop("component")

    groups = firsts.join(known.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    groups = groups.select(*key, F.coalesce("component", "doc_id").alias("component_id"))
    return rows.join(groups, key, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _open_pairs(left: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """Pairs (doc_id, other) that share a token, have different labels and may be similar.

    ``left`` has a row for each token of a document that isn't settled, with its label.
    """
    tokens = left.groupBy("token").agg(
        F.min("label").alias("low"),
        F.max("label").alias("high"),
        F.count("*").alias("n"),
        F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("members"),
    )
    # A shared passage has many tokens with the same documents; one of them will do.
    tokens = tokens.where("low < high").groupBy("members", "n").agg(F.min("token").alias("token"))
    few = left.join(tokens.where(F.col("n") <= FEW_DOCS).select("token"), "token")
    pairs = _passing(_pairs_of(few, few, percent), bitmaps, _probe, percent)

    tokens = tokens.where(F.col("n") > FEW_DOCS)
    parts = F.ceil(F.col("n") / GROUP_DOCS).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    # Every two parts of a large group meet somewhere.
    dealt = (
        left.join(tokens.select("token", parts.alias("parts")), "token")
        .select("token", "doc_id", "label", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        .select("token", "doc_id", "label", F.least("own", "part").alias("a"), F.greatest("own", "part").alias("b"))
    )

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        if len(rows) < 2 or rows["label"].nunique() < 2:
            return pd.DataFrame({"doc_id": [], "other": []}, dtype="int64")
        held = [np.frombuffer(t, np.uint64) for t in rows["tokens"]]
        tree = SignatureTree(np.stack([h[: BITS // 64] for h in held]), np.array([int(h[BITS // 64]) for h in held]))
        pairs = zip(*tree.candidates(rows["label"].to_numpy(), percent))
        found = [(i, j) for i, j in pairs if _probe(held[i], held[j], percent)]
        ids = rows["doc_id"].to_numpy()[np.array(found, int).reshape(-1, 2)]
        return pd.DataFrame({"doc_id": ids.min(axis=1), "other": ids.max(axis=1)})

    grouped = dealt.join(bitmaps, "doc_id").groupBy("token", "a", "b")
    return pairs.union(grouped.applyInPandas(run, "doc_id long, other long")).distinct()


def _pairs_of(left: DataFrame, others: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (doc_id, other) with a common token, different labels and like sizes."""
    other = others.select("token", "doc_id", "n_shingles", "label").toDF("token", "other", "other_n", "other_label")
    near = (100 * F.least("n_shingles", "other_n")) >= percent * F.greatest("n_shingles", "other_n")
    pairs = left.join(other, "token").where((F.col("label") != F.col("other_label")) & near)
    return pairs.select(F.least("doc_id", "other").alias("doc_id"), F.greatest("doc_id", "other").alias("other")).distinct()


def _marks(tokens: np.ndarray) -> bytes:
    """Signature and parities of a set, for ``_open_pairs`` and ``_probe``."""
    return signature(tokens).tobytes() + parities(tokens)


def _probe(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    return may_be_similar(a[BITS // 64 :], b[BITS // 64 :], percent)


def _with_tokens(rare: DataFrame, wanted: np.ndarray) -> DataFrame:
    """One row per document and rare token, for the tokens that pass the filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = np.asarray(batch["rare"].flatten())
            row = np.repeat(np.arange(len(batch)), np.diff(np.asarray(batch["rare"].offsets)))
            chosen = _passes(wanted, tokens & (FILTER_BITS - 1))
            columns = [pa.array(tokens[chosen], pa.int64()), batch["doc_id"].take(pa.array(row[chosen]))]
            yield pa.RecordBatch.from_arrays(columns, names=["token", "doc_id"])

    return rare.mapInArrow(run, "token long, doc_id long")


def _passing(pairs: DataFrame, table: DataFrame, test: Callable, percent: int) -> DataFrame:
    """The pairs (doc_id, other) whose ``tokens`` in ``table`` pass the test."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            same = [
                test(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), percent)
                for a, b in zip(f["tokens"], f["other_tokens"])
            ]
            yield f.loc[np.array(same, bool), ["doc_id", "other"]]

    both = pairs.join(table, "doc_id").join(table.toDF("other", "other_tokens"), "other")
    return both.mapInPandas(run, "doc_id long, other long")


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, unchanged, with only the smallest doc_id of each component.

    Rows without a doc_id belong to no component and are all kept.
    """
    named = docs.where(F.col("doc_id").isNotNull())
    groups = similar_groups(named, size, percent).where("doc_id = component_id").select("doc_id").distinct()
    rows = named.select(packed_row(named).alias("row"), F.col("doc_id").cast("long"))
    kept = rows.join(groups, "doc_id", "left_semi").select("row.*")
    return kept.union(docs.where(F.col("doc_id").isNull()))
