"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermowatch.llm.tables import saved


def components(edges: DataFrame) -> DataFrame:
    """node and component (smallest node reachable) for every node of ``edges`` (a, b).

    Each round ties the larger neighbours of a node, then the smaller ones, to its smallest
    neighbour, until every component is a star around its smallest node. The
    number of rounds grows with the logarithm of the longest path.
    """
    pair = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    edges = saved(edges.select(*pair).where("a <> b").distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = large.distinct()
        smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
        small = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = small.where("a <> b").union(smallest).distinct()
        edges = saved(edges.toDF("a", "b"), "edges")
    ends = edges.select("b").distinct().select("b", "b")
    return edges.union(ends).toDF("node", "component")
