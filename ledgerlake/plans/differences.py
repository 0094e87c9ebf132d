"""What a later delivery changed in a published mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.difference import differing_rows
from ledgerlake.plans.gold import daily_transaction_summary
from ledgerlake.plans.history import delivery_day
from ledgerlake.plans.silver import clean_accounts, clean_branches, clean_transactions
from ledgerlake.plans.warehouse_sql import DAILY_TRANSACTION_SUMMARY_SQL
from ledgerlake.schemas import DAILY_TRANSACTION_SUMMARY
from ledgerlake.session import new_run_dir
from ledgerlake.sources.snapshots import SnapshotTable
from ledgerlake.sources.tables import read_bronze

LAST_DELIVERY = "2024-06-30"
MART_KEYS = ["transaction_date", "branch_name", "account_type", "transaction_type"]


def mart_difference(mart: SnapshotTable, old: int, new: int) -> DataFrame:
    """Rows of the daily mart that version ``new`` added, removed or changed since version ``old``."""
    found = differing_rows(mart.read(old), mart.read(new), MART_KEYS, ["transaction_count", "total_amount"])
    return found.select(
        *MART_KEYS, "change", F.col("old.transaction_count").alias("old_count"), F.col("new.transaction_count").alias("new_count"),
        F.col("old.total_amount").alias("old_total"), F.col("new.total_amount").alias("new_total"))


def snapshot_difference(spark: SparkSession, tables_dir: str, last_delivery: str = LAST_DELIVERY) -> DataFrame:
    """Publish the daily mart as of ``last_delivery`` and as of now, and compare the two snapshots."""
    accounts, branches = (clean(read_bronze(spark, tables_dir, name)) for clean, name in (
        (clean_accounts, "accounts_raw"), (clean_branches, "branches_raw")))
    transactions = read_bronze(spark, tables_dir, "transactions_raw")
    delivered = delivery_day(F.col("source_file"))
    mart = SnapshotTable(spark, new_run_dir(spark, "daily-mart"))
    old, new = (mart.publish(DAILY_TRANSACTION_SUMMARY.conform(daily_transaction_summary(
        clean_transactions(rows, accounts), accounts, branches).withColumn("created_at", F.localtimestamp())))
        for rows in (transactions.where(delivered.isNull() | (delivered <= F.lit(last_delivery).cast("date"))), transactions))
    return mart_difference(mart, old, new)


def _part(name: str, transactions: str) -> str:
    return f"{name} AS ({DAILY_TRANSACTION_SUMMARY_SQL.replace('FROM transactions_raw', 'FROM ' + transactions)})"


#: Reference SQL (DuckDB dialect) for the job: both marts built in full and compared row by row.
SNAPSHOT_DIFFERENCE_SQL = f"""WITH earlier_rows AS (
  SELECT * FROM transactions_raw WHERE coalesce(try_strptime(nullif(regexp_extract(source_file,
    '^transactions_([0-9]{{8}})_s[0-9]{{3}}\\.csv$', 1), ''), '%Y%m%d') <= DATE '{LAST_DELIVERY}', true)
), {_part('old_mart', 'earlier_rows')}, {_part('new_mart', 'transactions_raw')}
SELECT coalesce(o.transaction_date, n.transaction_date) AS transaction_date, coalesce(o.branch_name, n.branch_name) AS branch_name,
  coalesce(o.account_type, n.account_type) AS account_type, coalesce(o.transaction_type, n.transaction_type) AS transaction_type,
  CASE WHEN o.transaction_type IS NULL THEN 'added' WHEN n.transaction_type IS NULL THEN 'removed' ELSE 'changed' END AS change,
  o.transaction_count AS old_count, n.transaction_count AS new_count, o.total_amount AS old_total, n.total_amount AS new_total
FROM old_mart o FULL JOIN new_mart n ON o.transaction_date IS NOT DISTINCT FROM n.transaction_date
  AND o.branch_name IS NOT DISTINCT FROM n.branch_name AND o.account_type = n.account_type AND o.transaction_type = n.transaction_type
WHERE (o.transaction_count, o.total_amount) IS DISTINCT FROM (n.transaction_count, n.total_amount)"""
