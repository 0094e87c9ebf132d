"""Bulk edits of a table: each takes the current rows and returns the next snapshot's rows.

Every edit is one declarative pass, so all assignments see the old values and
the whole batch succeeds or fails together; publishing the result is left to
:class:`~ledgerlake.sources.snapshots.SnapshotTable`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from ledgerlake.operators.quality import fail_rows
from ledgerlake.session import shared_dir


class EditError(ValueError):
    """The edit was rejected before anything was published."""


def conform_batch(batch: DataFrame, schema: StructType, key: str | None = None) -> DataFrame:
    """Bind batch columns to the table's by name; missing columns are NULL, unknown columns an error."""
    known = {f.name for f in schema.fields}
    unknown = [c for c in batch.columns if c not in known]
    if unknown:
        raise EditError(f"batch columns not in the table: {unknown}")
    return batch.select([
        (F.col(f.name) if f.name in batch.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def checked_decimal(value: Column, dtype: DecimalType, what: str) -> Column:
    """``value`` rounded half away from zero to ``dtype``; raises when it does not fit.

    The check does not depend on the session's ANSI setting.
    """
    wide = value.cast(DecimalType(38, dtype.scale))
    limit = F.lit(10 ** (dtype.precision - dtype.scale)).cast(DecimalType(38, 0))
    return F.when(wide.isNotNull() & (F.abs(wide) >= limit),
                  F.raise_error(F.concat(F.lit(f"{what} out of range: "), wide.cast("string")))
                  ).otherwise(wide).cast(dtype)


def assign_keys(batch: DataFrame, key: str, high_water: int) -> DataFrame:
    """Give every batch row a distinct key above ``high_water``, densely and without a global sort.

    Rows are numbered inside their partition; each partition's offset is the
    running total of the row counts of the partitions before it (one small row
    per partition).  The batch is checkpointed first, so that counts and numbers
    come from the same rows in the same partitions.
    """
    shared_dir(batch.sparkSession)
    tagged = batch.withColumn("_part", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)).checkpoint()
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(key, F.lit(high_water + 1) + F.col("_offset") + F.col("_pos")).drop(
        "_part", "_mid", "_pos", "_offset")


def insert_rows(table: DataFrame, batch: DataFrame, key: str, high_water: int,
                required: tuple[str, ...] = ()) -> DataFrame:
    """Old rows unchanged plus the batch, whose keys are generated above ``high_water``.

    The batch binds by column name.  A NULL in a ``required`` column or a value
    that does not fit its column type rejects the whole batch at run time.
    """
    schema = table.schema
    wanted = {f.name: f.dataType for f in schema.fields}
    checked = batch.select([
        checked_decimal(F.col(c), wanted[c], c).alias(c) if isinstance(wanted.get(c), DecimalType) else F.col(c)
        for c in batch.columns])
    bound = conform_batch(checked.drop(key) if key in checked.columns else checked, schema)
    checks = [F.col(c).isNull() for c in required]
    if checks:
        bad = checks[0]
        for c in checks[1:]:
            bad = bad | c
        bound = fail_rows(bound, bad, F.lit(f"batch row with NULL in a required column {list(required)}"),
                          required[0])
    keyed = assign_keys(bound.drop(key), key, high_water).select(*table.columns)
    return table.unionByName(keyed)


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Rows where ``predicate`` is true get ``assignments``, all computed from the old values.

    A NULL predicate leaves the row unchanged.  Assignments are cast to the
    column's type; decimals that do not fit fail the whole update.
    """
    hit = F.coalesce(predicate, F.lit(False))
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for c in df.columns:
        if c in assignments:
            new = assignments[c]
            if isinstance(types[c], DecimalType):
                new = checked_decimal(new, types[c], c)
            out.append(F.when(hit, new.cast(types[c])).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(out)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; false or NULL keeps the row."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def lookup_by_name(table: DataFrame, probes: DataFrame, name: str, value: str, order: str) -> DataFrame:
    """For each probe, the number of exact name matches and one matching value (of the lowest ``order``).

    The table is reduced to one row per name before the join, so repeated
    names never multiply probes.
    """
    per_name = table.groupBy(name).agg(F.count(F.lit(1)).alias("matches"),
                                       F.min_by(value, order).alias(value))
    joined = probes.join(per_name, probes["probe_name"] == per_name[name], "left")
    return joined.select("probe_name", F.coalesce(F.col("matches"), F.lit(0)).alias("matches"), F.col(value))


def raise_by_percent(amount: Column, percent, dtype: DecimalType) -> Column:
    """amount + amount * percent / 100, exact, rounded half away from zero to ``dtype``; NULL stays NULL."""
    from decimal import Decimal

    pct = F.lit(Decimal(str(percent))).cast(DecimalType(9, 4))
    return checked_decimal(amount + amount * pct / F.lit(100), dtype, "raised amount")
