"""Trend reports over the valid transactions: moving sums, period-over-period changes and mixes.

Each aggregates to a small series first (per province and day, per customer
and month, per branch, month and channel) and only then applies window
functions, so a window partition holds one row per day, month or channel,
never the raw transactions of a busy province, customer or branch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.plans.gold import MONEY, valid_transactions
from ledgerlake.plans.silver import silver_tables

TREND_DAYS = 7
DROP_SHARE = 0.5


def province_daily_trend(fact: DataFrame, accounts: DataFrame, branches: DataFrame, days: int = TREND_DAYS
                         ) -> DataFrame:
    """Valid volume per province and day, with the moving sum over the ``days`` days ending that day.

    Transactions are attributed through their account to its branch's
    province (inner matches); days without transactions have no row but still
    bound the moving window, which is defined on calendar days.
    """
    per_account_day = valid_transactions(fact).where(F.col("transaction_date").isNotNull()).groupBy(
        "account_id", F.to_date("transaction_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    provinces = branches.select("branch_id", "province")
    daily = (per_account_day.join(accounts.select("account_id", "branch_id"), "account_id")
             .join(provinces, "branch_id")
             .groupBy("province", "day")
             .agg(F.sum("n").alias("transactions"), F.sum("amount").cast(MONEY).alias("total_amount")))
    window = Window.partitionBy("province").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "province", "day", "transactions", "total_amount",
        F.sum("transactions").over(window).alias("moving_transactions"),
        F.sum("total_amount").over(window).cast(MONEY).alias("moving_amount"))


def customer_volume_drops(fact: DataFrame, accounts: DataFrame, share: float = DROP_SHARE) -> DataFrame:
    """Customer months whose valid volume fell below ``share`` of the previous active month's volume."""
    monthly = (valid_transactions(fact).where(F.col("transaction_date").isNotNull())
               .groupBy("account_id", F.trunc(F.to_date("transaction_date"), "month").alias("month"))
               .agg(F.sum("amount").alias("amount"))
               .join(accounts.select("account_id", "customer_id"), "account_id")
               .where(F.col("customer_id").isNotNull())
               .groupBy("customer_id", "month").agg(F.sum("amount").cast(MONEY).alias("total_amount")))
    prev = Window.partitionBy("customer_id").orderBy("month")
    with_prev = monthly.select(
        "customer_id", "month", "total_amount",
        F.lag("month").over(prev).alias("previous_month"),
        F.lag("total_amount").over(prev).alias("previous_amount"))
    return with_prev.where(F.col("total_amount") < F.col("previous_amount") * F.lit(share)).select(
        "customer_id", "month", "total_amount", "previous_month", "previous_amount",
        (F.col("total_amount").cast("double") / F.col("previous_amount").cast("double")).alias("ratio"))


def channel_mix(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Valid volume per branch, month and channel, with each channel's share of the branch month.

    Transactions reach their branch through their account (inner match; an
    account without a branch forms the NULL branch).  Counts and amounts are
    first summed per account, month and channel, so the join to the accounts
    and the final grouping see one row per such triple, however busy the
    account.  Shares are of the branch month's count and amount; a month whose
    amounts sum to zero has a NULL amount share.
    """
    per_account = (valid_transactions(fact).where(F.col("transaction_date").isNotNull())
                   .groupBy("account_id", F.trunc(F.to_date("transaction_date"), "month").alias("month"), "channel")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")))
    mix = (per_account.join(accounts.select("account_id", "branch_id"), "account_id")
           .groupBy("branch_id", "month", "channel")
           .agg(F.sum("n").alias("transactions"), F.sum("amount").cast(MONEY).alias("total_amount")))
    branch_month = Window.partitionBy("branch_id", "month")
    month_amount = F.sum("total_amount").over(branch_month).cast("double")
    return mix.select(
        "branch_id", "month", "channel", "transactions", "total_amount",
        (F.col("transactions") / F.sum("transactions").over(branch_month)).alias("share_of_transactions"),
        F.when(month_amount != 0, F.col("total_amount").cast("double") / month_amount).alias("share_of_amount"))


def province_daily_volume_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily valid volume per province with a 7-day moving sum."""
    s = silver_tables(spark, tables_dir, look_up_accounts=False)
    return province_daily_trend(s["fact_transaction"], s["dim_account"], s["dim_branch"])


def customer_volume_drop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer months whose valid volume fell below half of the previous active month."""
    s = silver_tables(spark, tables_dir, look_up_accounts=False)
    return customer_volume_drops(s["fact_transaction"], s["dim_account"])


def branch_channel_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of valid volume per branch and channel in each month."""
    s = silver_tables(spark, tables_dir, look_up_accounts=False)
    return channel_mix(s["fact_transaction"], s["dim_account"])
