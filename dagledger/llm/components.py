"""Connected groups in a large undirected graph given as links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dagledger.session import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Group the ids that links (``a``, ``b``) join, directly or through others.

    Returns ``node`` and ``component``, the smallest id of its group, for every
    id that has a link to another id; null ids and links of an id to itself
    are ignored. This is union-find as alternating star operations: each round
    first ties an id's larger neighbours, then its smaller ones, to its
    smallest neighbour, until only stars around the smallest ids are left. The
    rounds grow with the logarithm of the ids; every step is a partial
    aggregation or a join that Spark can split, so an id with very many links
    does not land in one task.
    """
    edges = staged(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        "links",
    )
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        edges = staged(_small_star(_large_star(edges)), "links")
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return least.select("high", F.col("least").alias("low")).union(moved).distinct()
