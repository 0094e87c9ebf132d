"""Reports on how customers, months and accounts changed over time.

* Every version of a customer as a dated period, and the KYC status that held at each transaction.
* What each month's volume looked like at every later month end, as late files and corrections came in.
* Transactions far above what their account usually moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.operators.dedup import one_per_key
from ledgerlake.plans.gold import MONEY, average_amount, valid_transactions
from ledgerlake.plans.silver import (
    CUSTOMER_TIES,
    TRANSACTION_TIES,
    add_row_flags,
    clean_accounts,
    silver_tables,
    validated_customers,
    validated_transactions,
)
from ledgerlake.sources.tables import read_bronze, read_table

#: The columns whose change begins a new period of a customer.
CUSTOMER_VALUES = ["customer_code", "full_name", "gender", "date_of_birth", "email", "phone_number", "city",
                   "kyc_status", "is_valid_email"]

ALERT_DAYS, ALERT_HISTORY, ALERT_FACTOR = 90, 5, 10

DELIVERED_ON = r"^transactions_([0-9]{8})_s[0-9]{3}\.csv\z"


def customer_periods(versions: DataFrame) -> DataFrame:
    """One row per period in which a customer's values stayed the same.

    ``versions`` are cleaned customer rows.  They follow each other by update time, an undated one last;
    of several with one time the first by its values counts.
    """
    single = one_per_key(versions, ["customer_id", "customer_updated_at"], CUSTOMER_TIES)
    in_time = Window.partitionBy("customer_id").orderBy(F.asc_nulls_last("customer_updated_at"))
    values = F.struct(*CUSTOMER_VALUES)
    starts = single.withColumn("_same", values.eqNullSafe(F.lag(values).over(in_time))).where(~F.col("_same"))
    return starts.select(
        "customer_id", *CUSTOMER_VALUES, F.col("customer_updated_at").alias("valid_from"),
        F.lead("customer_updated_at").over(in_time).alias("valid_to"),
        F.lead(F.lit(True)).over(in_time).isNull().alias("is_current"))


def kyc_periods(accounts: DataFrame, periods: DataFrame) -> DataFrame:
    """(account_id, customer_id, status, since, until): each account's time line, without gaps.

    An open end is NULL.  The status is NULL before the customer's first dated version, and always for
    accounts whose customer is missing or unknown.
    """
    dated = periods.where(F.col("valid_from").isNotNull()).select(
        F.col("customer_id").alias("_customer"), F.col("kyc_status").alias("status"),
        F.col("valid_from").alias("since"), F.col("valid_to").alias("until"))
    before = dated.groupBy("_customer").agg(F.min("since").alias("until")).select(
        "_customer", F.lit(None).cast("string").alias("status"), F.lit(None).cast("timestamp_ntz").alias("since"), "until")
    owned = accounts.select("account_id", "customer_id")
    return owned.join(dated.unionByName(before), F.col("customer_id") == F.col("_customer"), "left").drop("_customer")


def volume_by_kyc_status(fact: DataFrame, accounts: DataFrame, periods: DataFrame) -> DataFrame:
    """Valid transactions, their customers and volume per month and the KYC status of that time."""
    dated = valid_transactions(fact).where(F.col("transaction_date").isNotNull()).select(
        F.col("account_id").cast("bigint").alias("_account"), "transaction_date", "amount")
    at = F.col("transaction_date")
    # As in the account lookup of the fact, the key's type makes Spark shuffle both sides for this join
    # alone, so that it can split a busy account.
    line = kyc_periods(accounts, periods).withColumn("account_id", F.col("account_id").cast("bigint"))
    placed = dated.join(line, (F.col("_account") == F.col("account_id"))
                        & (F.col("since").isNull() | (F.col("since") <= at))
                        & (F.col("until").isNull() | (at < F.col("until"))))
    per_customer = placed.groupBy(F.trunc(F.to_date(at), "month").alias("month"), F.col("status").alias("status_then"),
                                  "customer_id").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    return per_customer.groupBy("month", "status_then").agg(
        F.sum("n").alias("transactions"), F.count("customer_id").alias("customers"),
        F.sum("amount").cast(MONEY).alias("total_amount"))


def delivery_day(source_file: Column) -> Column:
    """The day in a transaction file's name; NULL without a real date there."""
    day = F.try_to_timestamp(F.nullif(F.regexp_extract(source_file, DELIVERED_ON, 1), F.lit("")), F.lit("yyyyMMdd"))
    return day.cast("date")


def delivery_month(source_file: Column) -> Column:
    """The first day of the month in a transaction file's name; NULL without a real date there."""
    return F.trunc(delivery_day(source_file), "month")


def restated_volume(versions: DataFrame, accounts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Valid volume per transaction month as the files delivered by the end of each month show it.

    ``versions`` are cleaned transaction rows with ``delivered`` (a month; NULL: before all others), and
    ``deliveries`` has ``delivered`` for every row that arrived, also for those without a key.  A
    version counts from its delivery until one arrives that the fact prefers to it, so each is looked at
    once, not once for every month end.
    """
    own = Window.partitionBy("transaction_id")
    best_first = own.orderBy(F.desc_nulls_first("transaction_created_at"), *[F.asc_nulls_last(c) for c in TRANSACTION_TIES])
    ranked = versions.withColumn("_rank", F.row_number().over(best_first))
    arriving = own.orderBy(F.asc_nulls_first("delivered"))
    so_far = F.min("_rank").over(arriving.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    ruling = ranked.withColumn("_best", so_far).where("_rank = _best").withColumn(
        "_replaced", F.lead("delivered").over(arriving))
    valid = add_row_flags(ruling).where("is_valid_amount and is_valid_currency")
    spans = (valid.groupBy("account_id", "delivered", "_replaced",
                           F.trunc(F.to_date("transaction_date"), "month").alias("transaction_month"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
             .join(accounts.select("account_id"), "account_id", "left_semi")
             .groupBy("delivered", "_replaced", "transaction_month").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount")))
    # One value for each calendar month, however many rows there are.
    months = deliveries.select(F.collect_set("delivered")).scalar()
    shown = F.filter("_months", lambda m: (F.col("delivered").isNull() | (m >= F.col("delivered")))
                     & (F.col("_replaced").isNull() | (m < F.col("_replaced"))))
    return spans.withColumn("_months", months).select(F.explode(shown).alias("as_of_month"), "transaction_month", "n", "amount").groupBy(
        "as_of_month", "transaction_month").agg(
        F.sum("n").alias("transactions"), F.sum("amount").cast(MONEY).alias("total_amount"))


def unusual_amounts(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transactions of at least ten times the average of their account and currency in the 90 days before.

    The 90 days are put together from the earlier part of the transaction's own day, the totals of the 89
    days before and the later part of the day before those.  So rows only meet within one day of an
    account, and a busy account is spread over its days.
    """
    at = F.col("transaction_date")
    time = ((F.hour(at) * 3600 + F.minute(at) * 60) * F.lit(1_000_000).cast("bigint")
            + (F.extract(F.lit("SECONDS"), at) * 1_000_000).cast("bigint"))
    rows = valid_transactions(fact).where(at.isNotNull()).select(
        "transaction_id", "account_id", "transaction_date", "currency", "amount",
        F.unix_date(F.to_date(at)).alias("_day"), time.alias("_time"))
    account = ["account_id", "currency"]

    # Each row also appears 90 days later, as history for the rows of that day.
    seen = rows.withColumn("_day", F.explode(F.array(F.col("_day"), F.col("_day") + ALERT_DAYS))).withColumn(
        "_past", F.col("_day") != F.unix_date(F.to_date(at)))
    in_day = Window.partitionBy(*account, "_day").orderBy("_time")
    earlier, later = in_day.rangeBetween(Window.unboundedPreceding, -1), in_day.rangeBetween(0, Window.unboundedFollowing)
    today, first_day = F.when(~F.col("_past"), F.col("amount")), F.when(F.col("_past"), F.col("amount"))
    edges = seen.select(
        "*", (F.count(today).over(earlier) + F.count(first_day).over(later)).alias("_edge_n"),
        (F.coalesce(F.sum(today).over(earlier), F.lit(0)) + F.coalesce(F.sum(first_day).over(later), F.lit(0)))
        .alias("_edge_amount")).where(~F.col("_past"))

    days = rows.groupBy(*account, "_day").agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amount"))
    between = Window.partitionBy(*account).orderBy("_day").rangeBetween(1 - ALERT_DAYS, -1)
    full_days = days.select(*account, "_day", F.sum("_n").over(between).alias("_n"), F.sum("_amount").over(between).alias("_amount"))
    known = edges.join(full_days, [*account, "_day"]).withColumns({
        "history_count": F.col("_edge_n") + F.coalesce("_n", F.lit(0)),
        "_total": F.col("_edge_amount") + F.coalesce("_amount", F.lit(0))})
    alerts = known.where((F.col("history_count") >= ALERT_HISTORY)
                         & (F.col("amount") * F.col("history_count") >= F.col("_total") * ALERT_FACTOR))
    return alerts.join(accounts.select("account_id"), "account_id", "left_semi").select(
        "transaction_id", "account_id", "transaction_date", "currency", "amount", "history_count",
        average_amount(F.col("_total"), F.col("history_count")).alias("history_average"))


# ---------------------------------------------------------------- jobs over a data folder

def silver_customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each customer as a dated period."""
    return customer_periods(validated_customers(read_bronze(spark, tables_dir, "customers_raw")))


def kyc_status_at_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly valid volume by the KYC status that customers had when they transacted."""
    s = silver_tables(spark, tables_dir, look_up_accounts=False)
    return volume_by_kyc_status(s["fact_transaction"], s["dim_account"], silver_customer_history(spark, tables_dir))


def monthly_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each month's valid volume moved after month end."""
    delivered = delivery_month(F.col("source_file"))
    versions = validated_transactions(read_bronze(spark, tables_dir, "transactions_raw"), keep=("source_file",))
    return restated_volume(versions.withColumn("delivered", delivered),
                           clean_accounts(read_bronze(spark, tables_dir, "accounts_raw")),
                           read_table(spark, tables_dir, "transactions_raw").select(delivered.alias("delivered")))


def unusual_amount_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions far above what their account usually moves."""
    s = silver_tables(spark, tables_dir, look_up_accounts=False)
    return unusual_amounts(s["fact_transaction"], s["dim_account"])
