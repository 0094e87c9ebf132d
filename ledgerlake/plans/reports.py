"""Operational reports over the silver tables and gold marts.

Each report has a transform over DataFrames and a job over a data folder of
raw feeds (``(spark, tables_dir) -> DataFrame``) that builds the silver tables
it needs in the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.vocab import UNKNOWN
from ledgerlake.operators.lookup import flag_exists
from ledgerlake.plans.gold import (
    MONEY,
    activity_per_account,
    branch_performance_summary,
    customer_360,
    daily_transaction_summary,
    valid_transactions,
)
from ledgerlake.plans.silver import silver_tables


def _month(c: str) -> F.Column:
    return F.trunc(F.to_date(F.col(c)), "month")


# ---------------------------------------------------------------- transforms

def account_portfolio(accounts: DataFrame) -> DataFrame:
    """Accounts, overdrawn accounts and balance per branch, type and status (every status kept)."""
    return accounts.groupBy("branch_id", "account_type", "account_status").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("is_negative_balance")).alias("negative_accounts"),
        F.coalesce(F.sum("current_balance"), F.lit(0)).cast(MONEY).alias("total_balance"),
    )


def orphan_transaction_summary(fact: DataFrame) -> DataFrame:
    """Transactions whose account is not in the account dimension, per raw account id."""
    return fact.where(~F.col("is_valid_account")).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("total_amount"),
        F.min("transaction_date").alias("first_seen"),
        F.max("transaction_date").alias("last_seen"),
    )


def orphan_account_list(accounts: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Accounts whose customer or branch is missing from its dimension."""
    flagged = flag_exists(accounts, customers.select("customer_id"), "customer_id", "_has_customer")
    flagged = flag_exists(flagged, branches.select("branch_id"), "branch_id", "_has_branch")
    return flagged.where(~F.col("_has_customer") | ~F.col("_has_branch")).select(
        "account_id", "customer_id", "branch_id",
        (~F.col("_has_customer")).alias("missing_customer"),
        (~F.col("_has_branch")).alias("missing_branch"),
        "current_balance",
    )


def negative_balance_list(accounts: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Overdrawn accounts with owner name and branch name (NULL when missing from the dimension)."""
    overdrawn = accounts.where(F.col("is_negative_balance"))
    names = branches.select("branch_id", "branch_name")
    return (
        overdrawn.join(customers.select("customer_id", "full_name"), "customer_id", "left")
        .join(names, "branch_id", "left")
        .select("account_id", "account_number", "customer_id", "full_name", "branch_id", "branch_name",
                "account_status", "current_balance")
    )


def invalid_email_list(mart: DataFrame, customers: DataFrame) -> DataFrame:
    """High and medium value customers whose email fails the validity rule."""
    valuable = mart.where(F.col("customer_segment").isin("High Value", "Medium Value"))
    contacts = customers.where(~F.col("is_valid_email")).select("customer_id", "email", "phone_number")
    return valuable.join(contacts, "customer_id").select(
        "customer_id", "full_name", "email", "phone_number", "customer_segment", "total_balance")


def segment_counts(mart: DataFrame) -> DataFrame:
    """Customers, balance and verified customers per city and value segment."""
    return mart.groupBy("city", "customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_balance").cast(MONEY).alias("total_balance"),
        F.count_if(F.col("kyc_status") == F.lit("Verified")).alias("verified_customers"),
    )


def top_customers(mart: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` customers with the largest valid transaction amount, ranked (1 = largest).

    ``orderBy().limit()`` runs as a per-partition top-k followed by a merge of
    at most ``limit`` rows per partition, so no task sees the whole mart.
    """
    order = [F.desc("total_transaction_amount"), F.asc("customer_id")]
    top = mart.orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
        "customer_id", "full_name", "total_transactions", "total_transaction_amount", "customer_segment",
    )


def branch_ranking(branch_mart: DataFrame, branches: DataFrame) -> DataFrame:
    """Dense rank of branches by valid volume within their province, with their share of it."""
    by_province = Window.partitionBy("province")
    joined = branch_mart.select("branch_id", "total_transaction_amount").join(
        branches.select("branch_id", "province"), "branch_id")
    province_total = F.sum("total_transaction_amount").over(by_province)
    return joined.select(
        "branch_id", "province", "total_transaction_amount",
        F.dense_rank().over(by_province.orderBy(F.desc("total_transaction_amount"))).cast("int")
        .alias("province_rank"),
        F.when(province_total != F.lit(0), F.col("total_transaction_amount").cast("double")
               / province_total.cast("double")).alias("share"),
    )


def flag_summary(customers: DataFrame, accounts: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows and true/false counts of every silver flag; one pass over each table."""
    def counts(df: DataFrame, table: str, flags: list[str]) -> DataFrame:
        aggs = [F.count(F.lit(1)).alias("total_rows")] + [F.count_if(F.col(f)).alias(f) for f in flags]
        wide = df.agg(*aggs)
        entries = F.array(*[F.struct(F.lit(f).alias("flag_name"), F.col(f).alias("true_rows")) for f in flags])
        return wide.select(F.lit(table).alias("table_name"), "total_rows", F.explode(entries).alias("e")).select(
            "table_name", "e.flag_name", "total_rows", "e.true_rows",
            (F.col("total_rows") - F.col("e.true_rows")).alias("false_rows"))

    return (
        counts(customers, "dim_customer", ["is_valid_email"])
        .unionByName(counts(accounts, "dim_account", ["is_negative_balance"]))
        .unionByName(counts(fact, "fact_transaction", ["is_valid_account", "is_valid_amount", "is_valid_currency"]))
    )


def currency_split(fact: DataFrame) -> DataFrame:
    """Valid volume per month and currency."""
    return valid_transactions(fact).groupBy(_month("transaction_date").alias("month"), "currency").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").cast(MONEY).alias("total_amount"))


def merchant_spend(fact: DataFrame) -> DataFrame:
    """Valid card-payment volume per merchant (exact name) and month."""
    payments = valid_transactions(fact).where(F.col("transaction_type") == F.lit("Card Payment"))
    return payments.groupBy("merchant_name", _month("transaction_date").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("account_id").alias("accounts"),
        F.sum("amount").cast(MONEY).alias("total_amount"),
    )


def inactive_accounts(accounts: DataFrame, fact: DataFrame, days: int = 90) -> DataFrame:
    """Accounts with no valid transaction in the ``days`` days before the latest valid transaction.

    The reference time is a scalar subquery over the valid transactions.
    """
    valid = valid_transactions(fact)
    as_of = valid.select(F.max("transaction_date")).scalar()
    stats = activity_per_account(fact).select(
        "account_id", F.col("n").alias("valid_transactions"), F.col("last_date").alias("last_transaction_date"))
    cutoff = as_of - F.make_dt_interval(F.lit(days))
    joined = accounts.select("account_id", "account_status").join(stats, "account_id", "left")
    return joined.where(
        F.col("last_transaction_date").isNull() | (F.col("last_transaction_date") < cutoff)
    ).select("account_id", "account_status", "last_transaction_date",
             F.coalesce(F.col("valid_transactions"), F.lit(0)).cast("bigint").alias("valid_transactions"))


# Upper bounds (inclusive, in days) of the KYC backlog age bands; older cases fall in the last band.
KYC_AGE_BANDS = (30, 90)


def kyc_backlog(customers: DataFrame, as_of=None) -> DataFrame:
    """Customers whose latest version is KYC-Pending, aged and counted per city.

    A case's age is the number of days from its latest version's update time
    to ``as_of`` (by default the latest update time of any customer, so the
    report is repeatable on a given delivery).  Undated versions are counted
    separately and never aged.  The grouping is per city, so a partial
    aggregate runs before the shuffle.
    """
    if as_of is None:
        as_of = customers.select(F.max("customer_updated_at")).scalar()
    pending = customers.where(F.col("kyc_status") == F.lit("Pending")).select(
        "city", F.datediff(F.to_date(F.lit(as_of)), F.to_date("customer_updated_at")).alias("age"))
    low = 0
    bands = []
    for high in KYC_AGE_BANDS:
        bands.append(F.count_if(F.col("age").between(low, high)).alias(f"days_{low}_{high}"))
        low = high + 1
    bands.append(F.count_if(F.col("age") >= low).alias(f"days_over_{low - 1}"))
    return pending.groupBy("city").agg(
        F.count(F.lit(1)).alias("pending_customers"),
        *bands,
        F.count_if(F.col("age").isNull()).alias("undated_customers"),
        F.max("age").alias("oldest_days"),
        F.avg("age").alias("average_days"),
    ).withColumn("as_of_date", F.to_date(F.lit(as_of)))


def reconcile_marts(branches: DataFrame, accounts: DataFrame, fact: DataFrame) -> DataFrame:
    """Per branch: branch-mart totals against daily-mart totals plus valid Unknown-type transactions."""
    branch_mart = branch_performance_summary(branches, accounts, fact)
    daily = daily_transaction_summary(fact, accounts, branches).groupBy(F.col("branch_name").alias("_name")).agg(
        F.sum("transaction_count").alias("daily_count"), F.sum("total_amount").alias("daily_total"))
    unknown = (
        valid_transactions(fact).where(F.col("transaction_type") == F.lit(UNKNOWN))
        .groupBy("account_id").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
        .join(accounts.select("account_id", "branch_id"), "account_id")
        .groupBy("branch_id").agg(F.sum("n").alias("unknown_count"), F.sum("amount").alias("unknown_total"))
    )
    joined = branch_mart.join(daily, F.col("branch_name").eqNullSafe(F.col("_name")), "left").join(unknown, "branch_id", "left")
    out = joined.select(
        "branch_id", "branch_name",
        F.col("total_transactions").cast("bigint").alias("branch_count"),
        F.col("total_transaction_amount").cast(MONEY).alias("branch_total"),
        F.coalesce(F.col("daily_count"), F.lit(0)).cast("bigint").alias("daily_count"),
        F.coalesce(F.col("daily_total"), F.lit(0)).cast(MONEY).alias("daily_total"),
        F.coalesce(F.col("unknown_count"), F.lit(0)).cast("bigint").alias("unknown_count"),
        F.coalesce(F.col("unknown_total"), F.lit(0)).cast(MONEY).alias("unknown_total"),
    )
    return out.withColumn("balanced", (F.col("branch_total") == F.col("daily_total") + F.col("unknown_total"))
                          & (F.col("branch_count") == F.col("daily_count") + F.col("unknown_count")))


# ---------------------------------------------------------------- jobs over a data folder

def account_portfolio_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_portfolio(silver_tables(spark, tables_dir)["dim_account"])


def orphan_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_transaction_summary(silver_tables(spark, tables_dir)["fact_transaction"])


def orphan_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_tables(spark, tables_dir)
    return orphan_account_list(s["dim_account"], s["dim_customer"], s["dim_branch"])


def negative_balance_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_tables(spark, tables_dir)
    return negative_balance_list(s["dim_account"], s["dim_customer"], s["dim_branch"])


def invalid_email_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_tables(spark, tables_dir, look_up_accounts=False)
    mart = customer_360(s["dim_customer"], s["dim_account"], s["fact_transaction"])
    return invalid_email_list(mart, s["dim_customer"])


def customer_segment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_tables(spark, tables_dir, look_up_accounts=False)
    return segment_counts(customer_360(s["dim_customer"], s["dim_account"], s["fact_transaction"]))


def top_customers_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_tables(spark, tables_dir, look_up_accounts=False)
    return top_customers(customer_360(s["dim_customer"], s["dim_account"], s["fact_transaction"]))


def branch_volume_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_tables(spark, tables_dir, look_up_accounts=False)
    mart = branch_performance_summary(s["dim_branch"], s["dim_account"], s["fact_transaction"])
    return branch_ranking(mart, s["dim_branch"])


def data_quality_flag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_tables(spark, tables_dir)
    return flag_summary(s["dim_customer"], s["dim_account"], s["fact_transaction"])


def currency_volume_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return currency_split(silver_tables(spark, tables_dir)["fact_transaction"])


def merchant_spend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merchant_spend(silver_tables(spark, tables_dir)["fact_transaction"])


def account_inactivity(spark: SparkSession, tables_dir: str, days: int = 90) -> DataFrame:
    s = silver_tables(spark, tables_dir)
    return inactive_accounts(s["dim_account"], s["fact_transaction"], days)


def mart_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_tables(spark, tables_dir, look_up_accounts=False)
    return reconcile_marts(s["dim_branch"], s["dim_account"], s["fact_transaction"])


def kyc_backlog_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kyc_backlog(silver_tables(spark, tables_dir)["dim_customer"])
