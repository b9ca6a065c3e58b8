"""Connected components of a graph of links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b); root is the smallest node.

    Every round hangs the greater neighbours of a node, and then the smaller
    ones, on the smallest node next to it.  Paths shorten to stars in a number
    of rounds that grows with the logarithm of their length.  Each round is
    written to the shared folder, so a lost executor costs one round at most.
    """
    edges = saved(_downward(links), "links")
    before = _fingerprint(edges)
    while before[0]:
        edges = saved(_small_star(_large_star(edges)), "links")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("root").alias("node"), "root").distinct()
    return edges.unionByName(roots)


def _downward(links: DataFrame) -> DataFrame:
    """Every link once, as (node, root) with root < node."""
    return links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("node", F.col("root").alias("next")).unionByName(
        edges.select(F.col("root").alias("node"), F.col("node").alias("next")))
    least = both.groupBy("node").agg(F.min("next").alias("m"))
    least = least.select("node", F.least("node", "m").alias("m"))
    return (both.where(F.col("next") > F.col("node")).join(least, "node")
            .select(F.col("next").alias("node"), F.col("m").alias("root")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("root").alias("m"))
    moved = edges.join(least, "node").select(F.col("root").alias("node"), F.col("m").alias("root"))
    return (moved.where(F.col("node") != F.col("root"))
            .unionByName(least.select("node", F.col("m").alias("root"))).distinct())
