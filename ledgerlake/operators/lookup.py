"""Key lookups between a large table and a dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flag_exists(df: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``df[key]`` (an integer) is a key of ``keys``, which has each key once.

    Rows of ``df`` are never dropped or repeated.  A NULL key gives false.
    """
    # Adaptive execution splits a busy key over several tasks only if both sides come straight from a
    # shuffle for this join.  A dimension is already partitioned by its key, so the join compares the key
    # as another type: that makes Spark shuffle the narrow key column once more.
    marker = keys.select(F.col(key).cast("bigint").alias("_key"), F.lit(True).alias("_hit"))
    joined = df.join(marker, F.col(key).cast("bigint") == F.col("_key"), "left")
    return joined.withColumn(flag, F.coalesce(F.col("_hit"), F.lit(False))).drop("_key", "_hit")
