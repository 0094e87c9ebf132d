"""Runs of transactions in quick succession on one account, for fraud monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.plans.gold import valid_transactions
from ledgerlake.plans.incremental import changed_accounts
from ledgerlake.plans.warehouse_sql import SILVER_CTES

GAP_MINUTES = 30
LEAST_TRANSACTIONS = 3


def activity_bursts(fact: DataFrame) -> DataFrame:
    """Runs of three valid transactions or more in which each follows the one before within 30 minutes.

    Transactions in one half hour always belong to one run, so they are added up first.  Runs are then
    put together from half hours, of which even the busiest account has few.
    """
    half_hours = valid_transactions(fact).where(F.col("transaction_date").isNotNull()).groupBy(
        "account_id", F.window("transaction_date", f"{GAP_MINUTES} minutes")).agg(
        F.min("transaction_date").alias("first"), F.max("transaction_date").alias("last"),
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    in_order = Window.partitionBy("account_id").orderBy("first")
    goes_on = F.col("first") <= F.lag("last").over(in_order) + F.expr(f"INTERVAL {GAP_MINUTES} MINUTES")
    numbered = half_hours.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn(
        "run", F.sum("starts").over(in_order))
    return numbered.groupBy("account_id", "run").agg(
        F.min("first").alias("burst_start"), F.max("last").alias("burst_end"), F.sum("n").alias("transactions"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount")).where(
        F.col("transactions") >= LEAST_TRANSACTIONS).drop("run")


def update_bursts(bursts: DataFrame, old_fact: DataFrame, merged_fact: DataFrame, winners: DataFrame) -> DataFrame:
    """The bursts after a merge into the fact: those of accounts it touched are found anew, others stay as stored.

    A late transaction or a correction may start, join, extend or break runs, on the account that it names
    now and on the one that it named before.
    """
    touched = changed_accounts(old_fact, winners)
    fresh = activity_bursts(merged_fact.join(touched, "account_id", "left_semi"))
    return bursts.join(touched, "account_id", "left_anti").unionByName(fresh)


#: Reference SQL (DuckDB dialect): every transaction is compared with the one before.
ACTIVITY_BURSTS_SQL = SILVER_CTES + """
, marked AS (
  SELECT account_id, transaction_date, amount, CASE WHEN transaction_date <= lag(transaction_date) OVER (
    PARTITION BY account_id ORDER BY transaction_date) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM t_valid WHERE transaction_date IS NOT NULL
), runs AS (SELECT *, sum(starts) OVER (PARTITION BY account_id ORDER BY transaction_date) AS run FROM marked)
SELECT account_id, min(transaction_date) AS burst_start, max(transaction_date) AS burst_end, count(*) AS transactions,
  sum(amount)::DECIMAL(28,2) AS total_amount
FROM runs GROUP BY account_id, run HAVING count(*) >= 3"""
