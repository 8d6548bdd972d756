"""Connected components of a graph by alternating large-star and small-star steps.

A large-star step links every larger neighbour of a node to the smallest node
around it; a small-star step does so with the smaller neighbours. Taken in turn,
they shrink each component to a star around its smallest node within a number of
rounds that grows with the logarithm of the graph's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.frames import saved

LINKS_PER_FILE = 1_000_000


def _stars(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Link each pair's ``b`` to the centre of ``a``."""
    return pairs.join(nodes, "a").select(F.col("b").alias("a"), F.col("centre").alias("b"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    centres = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("centre"))
    return _stars(both.where("b > a"), centres).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` have a > b throughout, as large-star leaves them."""
    centres = edges.groupBy("a").agg(F.min("b").alias("centre"))
    moved = _stars(edges, centres).where("a <> b")
    return moved.unionByName(centres.select("a", F.col("centre").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``a``, ``b``.

    Links of a node to itself and links with a null end are ignored.
    """
    ends = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    edges = saved(edges.where("a <> b").select(*ends).distinct(), "components")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        # a step never adds links, so their number says how many files suffice
        edges = saved(_small_star(_large_star(edges)).coalesce(state[0] // LINKS_PER_FILE + 1), "components")
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
                             .distinct())
