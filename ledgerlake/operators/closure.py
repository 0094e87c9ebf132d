"""Transitive closure of an edge list by repeated joins (semi-naive evaluation).

Each round joins only the pairs found in the previous round (the frontier)
with the edges, and keeps the pairs not reached before, so every pair is
produced at the round equal to its shortest chain length.  Rounds stop when a
frontier is empty, which also ends cycles.  Every round is checkpointed to the
shared checkpoint folder, so lineage stays short and a lost executor only
repeats the current round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import shared_dir


def transitive_closure(edges: DataFrame, src: str, dst: str, max_rounds: int | None = None) -> DataFrame:
    """Pairs (src, dst) linked by a chain of edges, src != dst, with ``depth`` = fewest edges."""
    shared_dir(edges.sparkSession)
    step = edges.select(F.col(src).alias("_from"), F.col(dst).alias("_to")).distinct()
    first = step.where(F.col("_from") != F.col("_to")).select(
        F.col("_from").alias(src), F.col("_to").alias(dst)).withColumn("depth", F.lit(1)).checkpoint()
    levels = [first]
    frontier = first
    depth = 1
    while max_rounds is None or depth < max_rounds:
        reached = reduce(DataFrame.unionByName, levels).select(src, dst)
        extended = (
            frontier.select(F.col(src), F.col(dst).alias("_from"))
            .join(step, "_from")
            .select(F.col(src), F.col("_to").alias(dst))
            .where(F.col(src) != F.col(dst))
            .distinct()
        )
        new = extended.join(reached, [src, dst], "left_anti").withColumn("depth", F.lit(depth + 1)).checkpoint()
        if new.isEmpty():
            break
        levels.append(new)
        frontier = new
        depth += 1
    return reduce(DataFrame.unionByName, levels)
