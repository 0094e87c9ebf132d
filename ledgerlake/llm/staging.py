"""Tables written once in the shared folder, and names that cannot clash with a caller's columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake.session import stage

__all__ = ["free_name", "stage"]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (in any letter case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
