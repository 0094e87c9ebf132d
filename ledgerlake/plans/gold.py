"""Silver to gold: the daily transaction, customer 360 and branch performance marts.

Transactions are aggregated per account *before* they are joined to accounts
and branches.  Counts, sums and maxima decompose, so the marts are unchanged,
but the joins then see one row per account (and day and type) instead of one
per transaction, and a very active account no longer concentrates millions of
rows on one join task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.vocab import DEFAULT_SEGMENT, SEGMENTS, UNKNOWN
from ledgerlake.plans.silver import silver_tables, with_audit
from ledgerlake.schemas import BRANCH_PERFORMANCE_SUMMARY, CUSTOMER_360, DAILY_TRANSACTION_SUMMARY

MONEY = "decimal(18,2)"


def valid_transactions(fact: DataFrame) -> DataFrame:
    """Transactions whose account, amount and currency flags are all true."""
    return fact.where(F.col("is_valid_account") & F.col("is_valid_amount") & F.col("is_valid_currency"))


def average_amount(total: Column, count: Column) -> Column:
    """Exact total / count rounded half away from zero to cents (not ``avg``, which rounds early)."""
    return (total.cast(MONEY) / count.cast("decimal(20,0)")).cast(MONEY)


def segment(balance: Column) -> Column:
    """Customer value segment: the first inclusive lower bound the balance reaches."""
    expr = None
    for label, bound in SEGMENTS:
        cond = balance >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(DEFAULT_SEGMENT))


def activity_per_account(fact: DataFrame) -> DataFrame:
    """Valid transactions rolled up per account: count, amount and latest time."""
    return valid_transactions(fact).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("amount"),
        F.max("transaction_date").alias("last_date"),
    )


def daily_transaction_summary(fact: DataFrame, accounts: DataFrame, branches: DataFrame) -> DataFrame:
    """Daily count, total and average of valid typed transactions by branch name, account type and type.

    Inner matches only: transactions of unknown accounts and accounts at
    unknown branches are left out.  A NULL day is its own group and branches
    sharing a name form one group.
    """
    typed = valid_transactions(fact).where(F.col("transaction_type") != F.lit(UNKNOWN))
    per_account_day = typed.groupBy(
        "account_id", F.to_date("transaction_date").alias("transaction_date"), "transaction_type"
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    branch_names = branches.select("branch_id", "branch_name")
    located = (
        per_account_day.join(accounts.select("account_id", "branch_id", "account_type"), "account_id")
        .join(branch_names, "branch_id")
    )
    grouped = located.groupBy("transaction_date", "branch_name", "account_type", "transaction_type").agg(
        F.sum("n").alias("transaction_count"), F.sum("amount").cast(MONEY).alias("total_amount")
    )
    return grouped.withColumn(
        "average_amount", average_amount(F.col("total_amount"), F.col("transaction_count"))
    ).withColumn("transaction_count", F.col("transaction_count").cast("int"))


def customer_360(customers: DataFrame, accounts: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per customer: account counts and balance over all accounts, valid transaction totals."""
    holdings = accounts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_accounts"),
        F.count_if(F.col("account_status") == F.lit("Active")).alias("active_accounts"),
        F.sum("current_balance").alias("total_balance"),
    )
    activity = (
        activity_per_account(fact)
        .join(accounts.select("account_id", "customer_id"), "account_id")
        .groupBy("customer_id")
        .agg(F.sum("n").alias("total_transactions"), F.sum("amount").alias("total_transaction_amount"),
             F.max("last_date").alias("last_transaction_date"))
    )
    joined = (
        customers.select("customer_id", "customer_code", "full_name", "city", "kyc_status")
        .join(holdings, "customer_id", "left")
        .join(activity, "customer_id", "left")
    )
    balance = F.coalesce(F.col("total_balance"), F.lit(0)).cast(MONEY)
    return joined.select(
        "customer_id", "customer_code", "full_name", "city", "kyc_status",
        F.coalesce(F.col("total_accounts"), F.lit(0)).cast("int").alias("total_accounts"),
        F.coalesce(F.col("active_accounts"), F.lit(0)).cast("int").alias("active_accounts"),
        balance.alias("total_balance"),
        F.coalesce(F.col("total_transactions"), F.lit(0)).cast("int").alias("total_transactions"),
        F.coalesce(F.col("total_transaction_amount"), F.lit(0)).cast(MONEY).alias("total_transaction_amount"),
        F.col("last_transaction_date"),
        segment(balance).alias("customer_segment"),
    )


def branch_performance_summary(branches: DataFrame, accounts: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per branch: distinct customers, accounts and balance, valid transaction totals."""
    holdings = accounts.groupBy("branch_id").agg(
        F.count_distinct("customer_id").alias("total_customers"),
        F.count(F.lit(1)).alias("total_accounts"),
        F.sum("current_balance").alias("total_balance"),
    )
    activity = (
        activity_per_account(fact)
        .join(accounts.select("account_id", "branch_id"), "account_id")
        .groupBy("branch_id")
        .agg(F.sum("n").alias("total_transactions"), F.sum("amount").alias("total_transaction_amount"))
    )
    joined = (
        branches.select("branch_id", "branch_name", "city")
        .join(holdings, "branch_id", "left")
        .join(activity, "branch_id", "left")
    )
    return joined.select(
        "branch_id", "branch_name", "city",
        F.coalesce(F.col("total_customers"), F.lit(0)).cast("int").alias("total_customers"),
        F.coalesce(F.col("total_accounts"), F.lit(0)).cast("int").alias("total_accounts"),
        F.coalesce(F.col("total_balance"), F.lit(0)).cast(MONEY).alias("total_balance"),
        F.coalesce(F.col("total_transactions"), F.lit(0)).cast("int").alias("total_transactions"),
        F.coalesce(F.col("total_transaction_amount"), F.lit(0)).cast(MONEY).alias("total_transaction_amount"),
    )


def gold_tables(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three marts (without audit columns) over silver tables."""
    return {
        "daily_transaction_summary": daily_transaction_summary(
            silver["fact_transaction"], silver["dim_account"], silver["dim_branch"]),
        "customer_360": customer_360(silver["dim_customer"], silver["dim_account"], silver["fact_transaction"]),
        "branch_performance_summary": branch_performance_summary(
            silver["dim_branch"], silver["dim_account"], silver["fact_transaction"]),
    }


# ---------------------------------------------------------------- jobs over a data folder

def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily transaction mart built from the raw feeds of ``tables_dir``."""
    s = silver_tables(spark, tables_dir, look_up_accounts=False)
    mart = daily_transaction_summary(s["fact_transaction"], s["dim_account"], s["dim_branch"])
    return with_audit(mart, DAILY_TRANSACTION_SUMMARY)


def customer_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer 360 mart built from the raw feeds of ``tables_dir``."""
    s = silver_tables(spark, tables_dir, look_up_accounts=False)
    return with_audit(customer_360(s["dim_customer"], s["dim_account"], s["fact_transaction"]), CUSTOMER_360)


def branch_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The branch performance mart built from the raw feeds of ``tables_dir``."""
    s = silver_tables(spark, tables_dir, look_up_accounts=False)
    mart = branch_performance_summary(s["dim_branch"], s["dim_account"], s["fact_transaction"])
    return with_audit(mart, BRANCH_PERFORMANCE_SUMMARY)
