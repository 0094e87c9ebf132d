"""Keeping one row per key.

Both helpers number the rows of each key with ``row_number`` and keep the
first.  Spark plans this as a top-1 window and inserts a partial group limit
before the shuffle, so a hot key sends at most one row per map task across
the network.  Ties are broken on the remaining columns so the survivor does
not depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _tiebreak(df: DataFrame, exclude: Sequence[str]) -> list:
    return [F.asc_nulls_last(c) for c in df.columns if c not in exclude]


def latest_per_key(
    df: DataFrame, key: str | Sequence[str], order: str, tiebreak: Sequence[str] | None = None
) -> DataFrame:
    """Keep the row with the greatest ``order`` per key; a NULL ``order`` ranks above all values.

    Rows with a NULL key form one group like any other key; callers drop them
    first when NULL keys are not wanted.
    """
    keys = [key] if isinstance(key, str) else list(key)
    ties = [F.asc_nulls_last(c) for c in tiebreak] if tiebreak is not None else _tiebreak(df, keys + [order])
    w = Window.partitionBy(*keys).orderBy(F.desc_nulls_first(order), *ties)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def one_per_key(df: DataFrame, key: str | Sequence[str], tiebreak: Sequence[str] | None = None) -> DataFrame:
    """Keep any one row per key, chosen deterministically on the other columns."""
    keys = [key] if isinstance(key, str) else list(key)
    ties = [F.asc_nulls_last(c) for c in tiebreak] if tiebreak is not None else _tiebreak(df, keys)
    w = Window.partitionBy(*keys).orderBy(*ties)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
