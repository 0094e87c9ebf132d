"""Approximate statistics over the valid transactions, computed with mergeable sketches.

Each aggregate runs as a partial aggregation on every task followed by a
merge, so even a group holding a large share of all rows is never gathered
into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.vocab import UNKNOWN
from ledgerlake.plans.gold import MONEY, valid_transactions
from ledgerlake.plans.silver import silver_tables

# log2 of the HLL sketch size: relative standard error about 1.6%; small groups are counted exactly.
HLL_LG_K = 12
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000
# Counters of the frequent-items sketch; its error is at most 3.5 / 16384 of the rows with this many.
TRACKED_ITEMS = 10000


def distinct_customers_per_branch(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Estimated distinct customers with valid transactions per branch and calendar month.

    Transactions are first reduced to distinct (account, month) pairs, so the
    join to accounts sees at most one row per account and month.
    """
    months = valid_transactions(fact).select(
        "account_id", F.trunc(F.to_date("transaction_date"), "month").alias("month")).distinct()
    owners = accounts.select("account_id", "customer_id", "branch_id")
    attributed = months.join(owners, "account_id")
    return attributed.groupBy("branch_id", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", HLL_LG_K)).alias("customers_estimate"))


def amount_quantiles(fact: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile of valid amounts per type and currency; exact counts."""
    q = F.percentile_approx("amount", [0.5, 0.95], QUANTILE_ACCURACY)
    return valid_transactions(fact).groupBy("transaction_type", "currency").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "transaction_type", "currency", "n", F.col("_q")[0].cast(MONEY).alias("p50"),
        F.col("_q")[1].cast(MONEY).alias("p95"))


def frequent_items(df: DataFrame, column: str, limit: int, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """(item, count_estimate) for the ``limit`` most frequent values of ``column``, NULL not counted.

    An estimate is never below the true count.
    """
    top = F.call_function("approx_top_k", F.col(column), F.lit(limit), F.lit(tracked))
    return df.where(F.col(column).isNotNull()).agg(top.alias("top")).select(F.inline("top").alias("item", "count_estimate"))


def top_merchants(fact: DataFrame, limit: int = 20) -> DataFrame:
    """The merchants with the most valid transactions, from a one-pass frequent-items sketch."""
    named = valid_transactions(fact).where(F.col("merchant_name") != F.lit(UNKNOWN))
    top = frequent_items(named, "merchant_name", limit).withColumnRenamed("item", "merchant_name")
    order = Window.orderBy(F.desc("count_estimate"), F.asc("merchant_name"))  # over ``limit`` rows
    return top.select(F.row_number().over(order).cast("int").alias("rank_no"), "merchant_name", "count_estimate")


# ---------------------------------------------------------------- jobs over a data folder

def approx_distinct_customers_per_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_tables(spark, tables_dir, look_up_accounts=False)
    return distinct_customers_per_branch(s["fact_transaction"], s["dim_account"])


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return amount_quantiles(silver_tables(spark, tables_dir)["fact_transaction"])


def approx_top_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_merchants(silver_tables(spark, tables_dir)["fact_transaction"])
