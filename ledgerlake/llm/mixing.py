"""Mixing the sources of a corpus to target weights by Poisson replication.

A source that has ``size`` units of text (UTF-8 bytes) and should fill a share of the
mixture needs each document ``share * total / size`` times on average.  Each document
gets its own whole number of copies: a hash of the document and a seed is a uniform
number, and the inverse of the Poisson distribution turns it into a count.  So the
choice needs no state, is the same in every run and is right on average for rates
below and above one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.staging import stage


def poisson_steps(rates: DataFrame) -> DataFrame:
    """(source, steps) for rows of source and rate: the source's cumulative Poisson distribution.

    ``steps`` is an array of (count, probability of that count or fewer) over twelve standard deviations
    around the mean.  Probabilities are built up as logarithms relative to the first count and scaled to
    sum 1, so no rate under- or overflows.
    """
    spread = F.sqrt("rate") * 12
    low = F.greatest(F.lit(0), F.floor(F.col("rate") - spread)).cast("long")
    counts = rates.withColumn("low", low).withColumn(
        "count", F.explode(F.sequence("low", F.ceil(F.col("rate") + spread + 20).cast("long"))))
    own = Window.partitionBy("source")
    upto = own.orderBy("count").rowsBetween(Window.unboundedPreceding, 0)
    step = F.when(F.col("count") > F.col("low"), F.log(F.col("rate") / F.col("count"))).otherwise(0.0)
    logs = counts.withColumn("log", F.sum(step).over(upto))
    weights = logs.withColumn("weight", F.exp(F.col("log") - F.max("log").over(own)))
    shares = weights.select("source", "count", (F.sum("weight").over(upto) / F.sum("weight").over(own)).alias("upto"))
    return shares.groupBy("source").agg(F.array_sort(F.collect_list(F.struct("count", "upto"))).alias("steps"))


def copies(steps: Column, uniform: Column) -> Column:
    """The smallest count whose cumulative probability exceeds ``uniform``."""
    return F.coalesce(F.get(F.filter(steps, lambda s: s["upto"] > uniform), 0)["count"],
                      F.element_at(steps, -1)["count"])


def tempered_weights(sizes: DataFrame, exponent: float) -> DataFrame:
    """Weights that lift small sources: size to the power ``exponent`` (1: as they are, 0: all alike)."""
    return sizes.select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def source_sizes(docs: DataFrame, source: str = "source", text: str = "text") -> DataFrame:
    """(source, size): UTF-8 bytes of text per source; a NULL source is one of its own."""
    return docs.groupBy(F.col(source).alias("source")).agg(
        F.sum(F.coalesce(F.octet_length(text), F.lit(0)).cast("long")).alias("size"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, exponent: float = 0.7, growth: float = 1.0,
                seed: int = 0, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The documents, each as often as its source's weight asks for, in an order shuffled over all partitions.

    ``weights`` has source and weight (any positive scale); without it, sizes to the power ``exponent``
    are the weights.  The mixture has about ``growth`` times the bytes of ``docs``.  Sources without a
    positive weight and sources without any text are left out.  Documents with equal id and text get
    the same number of copies.  All columns of ``docs`` are returned as they are.
    """
    sizes = stage(source_sizes(docs, source, text).where("size > 0"), "source-sizes")
    weights = tempered_weights(sizes, exponent) if weights is None else weights
    w = weights.where("weight > 0").select(F.col("source").alias("_source"), F.col("weight").cast("double"))
    wanted = sizes.join(w, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    total, all_weights = wanted.agg(F.sum("size"), F.sum("weight")).first()
    scale = growth * (total or 0) / (all_weights or 1)
    # One row for each source.  Spark knows the size of a written table when it plans the join, so it sends
    # a small one to all tasks and doesn't shuffle the documents by source.
    rates = wanted.select("source", (scale * F.col("weight") / F.col("size")).alias("rate"))
    steps = stage(poisson_steps(rates).withColumnRenamed("source", "_source"), "source-rates")
    # The documents' own columns travel in one struct, so that none can clash with those added here.
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("of"),
                       F.xxhash64(F.lit(seed), doc_id, text).alias("hash"))
    uniform = F.shiftrightunsigned("hash", 11) / F.lit(float(1 << 53))
    counted = rows.join(steps, F.col("of").eqNullSafe(F.col("_source"))).select(
        "row", "hash", copies(F.col("steps"), uniform).alias("n")).where("n > 0")
    copied = counted.select("row", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"), "hash")
    place = copied.select("row", F.xxhash64(F.lit(seed), "hash", "copy").alias("place"))
    return place.repartition("place").sortWithinPartitions("place").select("row.*")
