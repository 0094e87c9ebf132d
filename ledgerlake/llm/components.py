"""Connected components of a large graph by alternating star contractions.

A *large star* hooks every larger neighbour of a node to the smallest member of
its neighbourhood; a *small star* does the same with the smaller neighbours.
Alternating them turns every component into one star around its smallest node
in a few rounds, whatever the component's size.  Neighbourhoods are reduced to
their minimum before the join, so no node's neighbours are ever gathered in one
place.  After M. Kiveris et al., "Connected Components in MapReduce and Beyond".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.staging import stage


def _hook(edges: DataFrame, minima: DataFrame) -> DataFrame:
    return edges.join(minima, "a")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    minima = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return _hook(both.where("b > a"), minima).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    minima = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = _hook(edges, minima).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(minima.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component): every node with an edge to another one, and the smallest node it can reach.

    Edges have no direction; repeated edges, loops and edges with a NULL end are allowed
    and the last two have no effect.  Nodes need an ordering.
    """
    x, y = F.col(a), F.col(b)
    current = stage(edges.where(x != y).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct(),
                    "edges")
    before = None
    while True:
        now = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct())
        before = now
        current = stage(_small_star(_large_star(current)), "edges")
