"""Validation that stops a job before anything is published."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ValidationError(RuntimeError):
    """Raised when a table fails its checks; nothing was published."""


def require_key(df: DataFrame, key: Iterable[str], table: str) -> None:
    """Raise :class:`ValidationError` if a key is NULL or occurs in more than one row."""
    key = list(key)
    missing = F.greatest(*[F.col(c).isNull() for c in key], F.lit(False))
    bad = df.groupBy(*key).count().where((F.col("count") > 1) | missing).first()
    if bad:
        raise ValidationError(f"{table}: key {tuple(bad[c] for c in key)} is missing or has {bad['count']} rows")


def problems(checks: Iterable[tuple[Column, str]]) -> Column:
    """Semicolon-separated names of the failed checks of a row; empty when all pass."""
    return F.concat_ws("; ", *[F.when(cond, F.lit(label)) for cond, label in checks])


def fail_rows(df: DataFrame, bad: Column, message: Column, carrier: str) -> DataFrame:
    """Pass rows through, raising ``message`` at run time on the first row where ``bad`` is true.

    The check is folded into column ``carrier``, which must be one that later steps need, so column
    pruning cannot remove it, but no key: filters on keys move to the scan, and with them the check.
    Unlike a filter it adds no constraint for the optimizer to propagate.
    """
    return df.withColumn(carrier, F.when(bad, F.raise_error(message)).otherwise(F.col(carrier)))


def parse_failures(pairs: Iterable[tuple[str, str]]) -> list[tuple[Column, str]]:
    """Checks for (raw, parsed) column pairs: non-NULL text that parsed to NULL."""
    return [(F.col(raw).isNotNull() & F.col(parsed).isNull(), f"malformed {parsed}") for raw, parsed in pairs]


def length_failures(limits: dict[str, int]) -> list[tuple[Column, str]]:
    """Checks for text longer than its limit."""
    return [(F.length(F.col(c)) > F.lit(n), f"{c} longer than {n}") for c, n in limits.items()]


def fail_if_any(df: DataFrame, bad: Column, message: Column) -> DataFrame:
    """Like :func:`fail_rows`, but as a filter, so the check survives even when no column is read.

    Used for checks on small tables, where the filter's extra planning work is negligible.
    """
    return df.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))
