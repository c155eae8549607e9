"""Exact top-k search by inner product, with a table of distances to pivots.

For vectors q and c, ``2 q.c = |q|^2 + |c|^2 - |q - c|^2``. The distances of both to
a pivot differ by at most ``|q - c|``, so the largest difference over many pivots
bounds the score from above. The candidates with the highest bounds are scored
first, then those whose bounds reach the k-th best score so far, and no others.
Scores are computed in doubles, which are exact for whole numbers below 2^53.

The search runs in blocks: each block of queries meets each block of
candidates in one task, and the best of all blocks are merged per query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 64
QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 8192
FIRST_SCORED = 512


def scaled(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and ``floor(scale * x)`` of each component, without unusable vectors.

    Null vectors and those that hold a null or a non-finite component are unusable.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall("v", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), x.alias("v")).where(F.col("v").isNotNull())
    return rows.where(finite).select("vec_id", F.transform("v", lambda v: F.floor(v * scale)).alias("v"))


def top_of_block(
    queries: np.ndarray, own: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its id, and ids and scores of its best candidates but itself."""
    rng = np.random.default_rng(len(ids))
    points, queries = points.astype(float), queries.astype(float)
    pivots = points[rng.choice(len(points), min(PIVOTS, len(points)), replace=False)]

    def to_pivots(x: np.ndarray) -> np.ndarray:
        """One row per pivot. Components are whole numbers, so the squares are exact."""
        return np.sqrt((pivots**2).sum(1)[:, None] + (x**2).sum(1) - 2 * pivots @ x.T)

    table, norms = to_pivots(points), (points**2).sum(1)
    apart, gap = np.empty(len(points)), np.empty(len(points))
    first = max(FIRST_SCORED, 2 * k)
    found = []
    for q, me, to in zip(queries, own, to_pivots(queries).T):
        apart.fill(0)
        for row, distance in zip(table, to):
            np.abs(np.subtract(row, distance, out=gap), out=gap)
            np.maximum(apart, gap, out=apart)
        norm = float((q**2).sum())
        # Rounding must not lower a bound.
        bounds = (norm + norms - apart**2) / 2 + 1e-9 * (norm + norms) + 1e-6
        bounds[ids == me] = -np.inf
        # The best bounds first: their scores show which of the others can still matter.
        some = np.argpartition(-bounds, first)[:first] if first < len(points) else np.arange(len(points))
        scores = points[some] @ q
        scores[ids[some] == me] = -np.inf
        if first < len(points):
            least = np.partition(scores, -k)[-k]
            bounds[some] = -np.inf
            more = np.flatnonzero((bounds >= least) & (bounds > -np.inf))
            some, scores = np.concatenate([some, more]), np.concatenate([scores, points[more] @ q])
        least = np.partition(scores, -k)[-k] if k < len(scores) else -np.inf
        best = np.flatnonzero((scores >= least) & (scores > -np.inf))
        best = best[np.lexsort((ids[some[best]], -scores[best]))[:k]]
        found.append((me, ids[some[best]], scores[best].astype("int64")))
    return found


def search(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """Per query its ``k`` best: query_id, rank, vec_id, score; ties go to the smaller id.

    ``vectors`` has vec_id and integer components v, small enough that sums of their
    products stay below 2^53; ``is_query`` is a condition on vec_id. Only vectors of equal length
    are compared. A repeated row counts once, as a query and as a candidate.
    """
    sizes = vectors.agg(F.count("*").alias("all"), F.count_if(is_query).alias("queries")).first()
    query_blocks = -(-sizes["queries"] // QUERY_BLOCK) or 1
    blocks = -(-sizes["all"] // CANDIDATE_BLOCK) or 1

    def dealt(rows: DataFrame, own: str, n: int, other: str, m: int, query: bool) -> DataFrame:
        """Rows in their own block, once for each block of the other side."""
        return rows.select(
            F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other),
            F.size("v").alias("width"),
            "vec_id",
            "v",
            F.lit(query).alias("query"),
        )

    both = dealt(vectors, "block", blocks, "query_block", query_blocks, False).unionByName(
        dealt(vectors.where(is_query), "query_block", query_blocks, "block", blocks, True)
    )

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        values, ids, asked = np.stack(rows["v"]).astype("int64"), rows["vec_id"].to_numpy(), rows["query"].to_numpy(bool)
        # Copies of a row share their block.
        copies = pd.DataFrame({"id": ids, "query": asked, "v": [v.tobytes() for v in values]}).duplicated().to_numpy()
        values, ids, asked = values[~copies], ids[~copies], asked[~copies]
        if asked.all() or not asked.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        found = top_of_block(values[asked], ids[asked], values[~asked], ids[~asked], k)
        return pd.DataFrame(
            {
                "query_id": np.repeat([f[0] for f in found], [len(f[1]) for f in found]),
                "vec_id": np.concatenate([f[1] for f in found]),
                "score": np.concatenate([f[2] for f in found]),
            }
        )

    found = both.groupBy("block", "query_block", "width").applyInPandas(
        run, "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
