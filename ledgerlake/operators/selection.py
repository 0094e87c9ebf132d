"""Exact medians of groups of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import shared_dir

#: Each round splits the remaining range of a group's values into this many equal parts (a power of two).
PART_BITS = 15


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Keys, rows and median_sum per group: the sum of the two middle values (the middle one twice if it is alone).

    ``value`` is a long.  Spark's exact percentile holds all distinct values of a group in one task; here
    every round counts the values in equal ranges and goes on with the range that holds the middle, until
    it has one value.  A task sees counts of ranges only.  Rows with a NULL value are left out, NULL keys
    form groups of their own.
    """
    shared_dir(rows.sparkSession)
    names = [f"k{i}" for i in range(len(keys))]
    counts = rows.where(F.col(value).isNotNull()).groupBy(
        *[F.col(k).alias(n) for k, n in zip(keys, names)], F.col(value).alias("value")).agg(
        F.count(F.lit(1)).alias("n")).checkpoint()
    # The two middle places of each group, counted from 1 in the range that is left.
    sizes = counts.groupBy(*names).agg(F.sum("n").alias("rows"))
    sought = sizes.select(*names, "rows", F.posexplode(F.array(
        F.expr("(rows + 1) div 2"), F.expr("(rows + 2) div 2"))).alias("middle", "place"))
    bits = [*range(4 * PART_BITS, 0, -PART_BITS), 0]
    for before, now in zip([None, *bits], bits):
        same = [F.col(f"c.{k}").eqNullSafe(F.col(f"s.{k}")) for k in names]
        if before is not None:
            same.append(F.shiftright("c.value", before) == F.col("s.part"))
        parts = counts.alias("c").join(sought.alias("s"), reduce(lambda a, b: a & b, same, F.lit(True))).groupBy(
            *[F.col(f"s.{k}").alias(k) for k in names], "rows", "middle", "place",
            F.shiftright("c.value", now).alias("part")).agg(F.sum("n").alias("n"))
        up_to = F.sum("n").over(Window.partitionBy(*names, "middle").orderBy("part"))
        sought = parts.withColumn("up_to", up_to).where("place > up_to - n AND place <= up_to").select(
            *names, "rows", "middle", (F.col("place") - F.col("up_to") + F.col("n")).alias("place"), "part").checkpoint()
    return sought.groupBy(*names, "rows").agg(F.sum("part").alias("median_sum")).select(
        *[F.col(n).alias(k) for n, k in zip(names, keys)], "rows", "median_sum")
