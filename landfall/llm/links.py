"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.frames import durable


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that can be reached from it, for every node
    of ``links`` (columns ``a`` and ``b``, in any order, repeats allowed).

    Alternates two steps until nothing changes: every node passes its smallest neighbour to
    its larger neighbours, then to its smaller ones. Each step keeps the graph connected and
    never adds links, and a long chain shrinks by a constant factor, so the number of steps
    follows the logarithm of the longest path.
    """
    # The steps read the links several times and need the same ones each time.
    edges = durable(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        edges = durable(_to_smallest(_to_smallest(edges, larger=True), larger=False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Links the larger (or else the smaller) neighbours of each node, and in the second case
    the node itself, with the smallest of them. In ``edges``, ``a`` is above ``b``."""
    seen = edges.select("a", "b")
    if larger:
        seen = seen.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = seen.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    moved = seen.join(least, "a")
    if larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return moved.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
        least.select("a", F.col("m").alias("b"))).distinct()
