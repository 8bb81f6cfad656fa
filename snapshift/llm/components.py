"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshift.llm.common import stored


def starred(edges: DataFrame) -> DataFrame:
    """Edges that connect the same nodes as ``edges`` (columns ``a``, ``b``), each from a larger node ``a`` to a smaller ``b``, stored.

    One round: it points each node's larger neighbours, then the node and its smaller
    ones, at the smallest node around.  A star is done by then.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
    # a node whose smaller neighbours moved on still belongs to the smallest of them
    return stored(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "edges")


def ordered(edges: DataFrame) -> DataFrame:
    """The distinct ``edges`` from larger to smaller nodes, stored."""
    apart = edges.where(F.col("a") != F.col("b"))
    return stored(apart.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")


def named(edges: DataFrame) -> DataFrame:
    """``(node, component)`` of all nodes: the smallest one that an edge leads to, or the node itself."""
    ends = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).groupBy("node").agg(F.min("component").alias("component"))


def connected(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``a``, ``b``) that has another one as neighbour.

    The component is the smallest node that can be reached.  The edges shrink to one
    star per component in a logarithmic number of rounds, and no step gathers the
    neighbours of a node.
    """
    edges, before = ordered(edges), None
    for _ in range(max_rounds):
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before or not now[0]:
            return named(edges)
        edges, before = starred(edges), now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
