"""Bulk edits of the lab's operational tables (employees, orders), published as snapshots.

A :class:`LabStore` keeps each table as a :class:`SnapshotTable` under one root
folder.  Every edit reads the current snapshot, computes the next one in a
single pass and publishes it; a failed edit publishes nothing.  The store keeps
each table's key high-water mark, so generated keys never reuse deleted ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlake.operators.edits import delete_where, insert_rows, lookup_by_name, raise_by_percent, update_where
from ledgerlake.session import new_run_dir
from ledgerlake.sources import files
from ledgerlake.sources.snapshots import SnapshotTable
from ledgerlake.sources.tables import read_table

KEYS = {"employees": "emp_id", "shop_orders": "order_id"}


class LabStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.spark, files.join(self.root, name))

    def high_water(self, name: str) -> int:
        return int(self.table(name).metadata().get("high_water", 0))

    def max_key(self, df: DataFrame, key: str) -> int:
        value = df.agg(F.max(key)).first()[0]
        return int(value) if value is not None else 0

    def load(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as the first snapshot of ``name``."""
        key = KEYS[name]
        self.table(name).publish(df, {"high_water": self.max_key(df, key)})
        return self.table(name).read()

    def edit(self, name: str, change: Callable[[DataFrame, int], DataFrame], high_water: int | None = None
             ) -> DataFrame:
        """Publish ``change(current rows, key high-water mark)`` as the next snapshot and return it.

        The high-water mark covers all keys that the table has had, also those given explicitly, so
        deleting rows never makes their keys available again.
        """
        table = self.table(name)
        mark = max(self.high_water(name), self.max_key(table.read(), KEYS[name]), high_water or 0)
        version = table.publish(change(table.read(), mark), {"high_water": mark})
        return table.read(version)


def fresh_store(spark: SparkSession, tables_dir: str, *names: str) -> LabStore:
    """A new store whose tables start as the named input tables of ``tables_dir``."""
    store = LabStore(spark, new_run_dir(spark, "lab"))
    for name in names:
        store.load(name, read_table(spark, tables_dir, name))
    return store


# ---------------------------------------------------------------- edits

def insert_batch(store: LabStore, name: str, batch: DataFrame, required: tuple[str, ...] = ()) -> DataFrame:
    """Append ``batch`` (bound by column name) with generated keys.

    Keys start above both the stored high-water mark and the greatest key in
    the table, so they never collide with explicit or deleted keys.
    """
    batch = batch.checkpoint()
    key = KEYS[name]
    current = store.table(name).read()
    start = max(store.high_water(name), store.max_key(current, key))
    added = batch.count()
    return store.edit(name, lambda rows, _: insert_rows(rows, batch, key, start, required), start + added)


def employee_update(rows: DataFrame, dept: str = "Engineering", new_dept: str = "Platform",
                    salary_step: str = "500.00") -> DataFrame:
    """Matching employees move to ``new_dept`` and get ``salary_step`` more; both from the old values."""
    from decimal import Decimal

    return update_where(rows, F.col("dept") == F.lit(dept), {
        "dept": F.lit(new_dept),
        "salary": F.col("salary") + F.lit(Decimal(salary_step)),
    })


def ship_large_pending(rows: DataFrame, threshold: str = "100.00") -> DataFrame:
    """Pending orders above ``threshold`` become shipped."""
    from decimal import Decimal

    predicate = (F.col("status") == F.lit("pending")) & (F.col("amount") > F.lit(Decimal(threshold)))
    return update_where(rows, predicate, {"status": F.lit("shipped")})


def drop_cancelled(rows: DataFrame) -> DataFrame:
    """Orders with status exactly 'cancelled' are removed."""
    return delete_where(rows, F.col("status") == F.lit("cancelled"))


def raise_salaries(rows: DataFrame, percent=10) -> DataFrame:
    """Every salary raised by ``percent``, rounded half away from zero; all rows or none."""
    dtype = rows.schema["salary"].dataType
    assert isinstance(dtype, DecimalType)
    return rows.withColumn("salary", raise_by_percent(F.col("salary"), percent, dtype))


def salary_by_name(employees: DataFrame, probes: DataFrame) -> DataFrame:
    """Salary lookup by exact name for many probe names at once; at most one row per probe."""
    return lookup_by_name(employees, probes.select("probe_name").distinct(), "name", "salary", "emp_id").select(
        "probe_name", F.col("matches").cast("bigint").alias("matches"), "salary")


# ---------------------------------------------------------------- jobs over a data folder

def _edited(spark: SparkSession, tables_dir: str, name: str, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    store = fresh_store(spark, tables_dir, name)
    return store.edit(name, lambda rows, _: change(rows))


def employee_update_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engineering employees move to Platform with 500.00 more salary; the next snapshot."""
    return _edited(spark, tables_dir, "employees", employee_update)


def order_status_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Large pending orders are marked shipped; the next snapshot."""
    return _edited(spark, tables_dir, "shop_orders", ship_large_pending)


def order_delete_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled orders are removed; the next snapshot (the key high-water mark is kept)."""
    return _edited(spark, tables_dir, "shop_orders", drop_cancelled)


def salary_raise(spark: SparkSession, tables_dir: str, percent=10) -> DataFrame:
    """Every salary raised by ``percent`` (default 10); the next snapshot."""
    return _edited(spark, tables_dir, "employees", lambda rows: raise_salaries(rows, percent))


