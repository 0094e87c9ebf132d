"""Which rows differ between two versions of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ranges of hashed keys that get a checksum of their own.
RANGES = 65_536


def _placed(version: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    return version.select(*keys, *values, F.pmod(F.xxhash64(*keys), F.lit(RANGES)).alias("_range"))


def _checksums(placed: DataFrame, keys: list[str], values: list[str], name: str) -> DataFrame:
    # NULL leaves a hash as it is, so which values are NULL goes in as well.
    content = keys + values
    holes = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in content])
    return placed.groupBy("_range").agg(F.struct(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*content, holes)).alias("one"),
        F.bit_xor(F.xxhash64(holes, *reversed(content))).alias("two")).alias(name))


def differing_rows(old: DataFrame, new: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Rows of only one version, and rows whose ``values`` changed; NULL counts as a value.

    ``keys`` are unique in each version, both of which have the same column types.  Returns the keys, ``change`` (added,
    removed or changed), and the structs ``old`` and ``new``, NULL where a version lacks the row.

    Both versions are first summed up as checksums of key ranges, which is all that is compared where
    nothing changed.  Only rows of ranges that differ are shuffled and joined.
    """
    before, after = (_placed(v, keys, values) for v in (old, new))
    ranges = _checksums(before, keys, values, "old").join(_checksums(after, keys, values, "new"), "_range", "full").where(
        ~F.col("old").eqNullSafe(F.col("new"))).select("_range")

    def side(placed: DataFrame, name: str) -> DataFrame:
        return placed.join(ranges, "_range", "left_semi").select(
            *[F.col(k).alias(f"_{name}_{k}") for k in keys], F.struct(*values).alias(name))

    equal: Column = F.lit(True)
    for k in keys:
        equal = equal & F.col(f"_old_{k}").eqNullSafe(F.col(f"_new_{k}"))
    joined = side(before, "old").join(side(after, "new"), equal, "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return joined.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *[F.when(F.col("new").isNull(), F.col(f"_old_{k}")).otherwise(F.col(f"_new_{k}")).alias(k) for k in keys],
        change.alias("change"), "old", "new")
