"""Reports for finance: daily balances, volume with every subtotal, median amounts, and payments matched with a partner's."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.vocab import UNKNOWN
from ledgerlake.operators.pairing import closest_pairs
from ledgerlake.operators.selection import exact_medians
from ledgerlake.plans.gold import valid_transactions
from ledgerlake.plans.silver import clean_accounts, clean_transactions, silver_tables
from ledgerlake.session import shared_dir
from ledgerlake.sources.tables import read_bronze

TOTALS = "decimal(28,2)"
PARTNER_HOURS = 72


# ---------------------------------------------------------------- balances

def balance_history(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each account's balance at the end of every day on which it moved.

    Goes back from ``current_balance``, which is the balance after all transactions.  Deposits raise a
    balance; all other known types lower it.  The running totals see one row per account and day, so even
    the busiest account has no more rows there than its history has days.
    """
    signed = F.when(F.col("transaction_type") == "Deposit", F.col("amount")).otherwise(-F.col("amount"))
    moved = valid_transactions(fact).where(F.col("transaction_date").isNotNull() & (F.col("transaction_type") != UNKNOWN))
    days = moved.groupBy("account_id", F.to_date("transaction_date").alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum(signed).cast(TOTALS).alias("net_change"))
    # From the latest day back: what came after a day is taken off again.
    since = Window.partitionBy("account_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    later = F.coalesce(F.sum("net_change").over(since), F.lit(0))
    return days.join(accounts.select("account_id", "current_balance"), "account_id").select(
        "account_id", "day", "transactions", "net_change",
        (F.col("current_balance") - later).cast(TOTALS).alias("closing_balance"))


def account_balance_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance of every account at the end of each day on which it moved."""
    s = silver_tables(spark, tables_dir, look_up_accounts=False)
    return balance_history(s["fact_transaction"], s["dim_account"])


# ---------------------------------------------------------------- volume

def volume_levels(fact: DataFrame, accounts: DataFrame, branches: DataFrame) -> DataFrame:
    """Valid volume and customers in total, per province and per branch, each with and without account type and month.

    Transactions are added up per account and month first.  Distinct customers can't be added up, so
    every group is formed per customer before its customers are counted.
    """
    monthly = valid_transactions(fact).groupBy(
        "account_id", F.trunc("transaction_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").cast(TOTALS).alias("amount"))
    located = monthly.join(accounts.select("account_id", "customer_id", "branch_id", "account_type"), "account_id").join(
        branches.select("branch_id", "province"), "branch_id")
    regions = {"total": [], "province": ["province"], "branch": ["province", "branch_id"]}
    ways = [(level, by_type, by_month) for level in regions for by_type in (False, True) for by_month in (False, True)]

    def columns(level: str, by_type: bool, by_month: bool) -> list[str]:
        return regions[level] + ["account_type"] * by_type + ["month"] * by_month

    used = ["province", "branch_id", "account_type", "month"]
    # Each row goes into one group of every way; columns that a way doesn't use are NULL.
    groups = F.array(*[F.struct(
        F.lit(way[0]).alias("region_level"), F.lit(way[1]).alias("by_account_type"), F.lit(way[2]).alias("by_month"),
        *[(F.col(c) if c in columns(*way) else F.lit(None).cast(located.schema[c].dataType)).alias(c) for c in used])
        for way in ways])
    keys = ["region_level", "by_account_type", "by_month", *used]
    whole = located.groupBy("customer_id", *used).agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    # Dealt out by customer before they are repeated, the rows of a customer's groups are already together.
    n = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_customer = whole.repartition(n, "customer_id").select("customer_id", "n", "amount", F.explode(groups).alias("g")).select(
        "customer_id", "n", "amount", "g.*").groupBy("customer_id", *keys).agg(
        F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    return per_customer.groupBy(*keys).agg(
        F.sum("n").alias("transactions"), F.sum("amount").cast(TOTALS).alias("total_amount"),
        F.count("customer_id").alias("customers"))


def volume_at_all_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume and customers by region, account type and month, with every subtotal."""
    s = silver_tables(spark, tables_dir, look_up_accounts=False)
    return volume_levels(s["fact_transaction"], s["dim_account"], s["dim_branch"])


# ---------------------------------------------------------------- typical amounts

def median_amounts(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Exact median of the valid amounts per branch and month; currencies together, as in the marts.

    Transactions without a date form a month of their own, NULL.
    """
    branches = accounts.where(F.col("branch_id").isNotNull()).select("account_id", "branch_id")
    cents = valid_transactions(fact).join(branches, "account_id").select(
        "branch_id", F.trunc("transaction_date", "month").alias("month"), (F.col("amount") * 100).cast("long").alias("cents"))
    median = F.col("median_sum").cast("decimal(19,0)") * F.lit("0.005").cast("decimal(4,3)")
    return exact_medians(cents, ["branch_id", "month"], "cents").select(
        "branch_id", "month", F.col("rows").alias("transactions"), median.cast("decimal(19,3)").alias("median_amount"))


def exact_amount_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact median amount of every branch and month."""
    s = silver_tables(spark, tables_dir, look_up_accounts=False)
    return median_amounts(s["fact_transaction"], s["dim_account"])


# ---------------------------------------------------------------- partner payments

def match_payments(partner: DataFrame, own: DataFrame, hours: int = PARTNER_HOURS) -> DataFrame:
    """Every valid, dated partner transaction with the own one of equal amount and currency that it pairs with.

    Both are cleaned facts.  The closest in time pair first, see :func:`closest_pairs`.
    """

    def events(fact: DataFrame, is_left: bool) -> DataFrame:
        return valid_transactions(fact).where(F.col("transaction_date").isNotNull()).select(
            "amount", "currency", F.lit(is_left).alias("is_left"), F.col("transaction_id").alias("id"),
            F.col("transaction_date").alias("time"))

    shared_dir(own.sparkSession)
    both = events(own, True).unionByName(events(partner, False)).checkpoint()
    pairs = closest_pairs(both, ["amount", "currency"], hours * 3600)
    return both.where("NOT is_left").join(pairs, F.col("id") == F.col("right_id"), "left").select(
        F.col("id").alias("partner_transaction_id"), F.col("time").alias("partner_date"), "amount", "currency",
        F.col("left_id").alias("own_transaction_id"), F.col("left_time").alias("own_date"))


def partner_payment_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payment partner's transactions matched with the bank's own."""
    accounts = clean_accounts(read_bronze(spark, tables_dir, "accounts_raw"))
    partner, own = (clean_transactions(read_bronze(spark, tables_dir, name), accounts)
                    for name in ("partner_transactions_raw", "transactions_raw"))
    return match_payments(partner, own)
