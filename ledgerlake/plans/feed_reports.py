"""Reports over the raw feeds: delivery monitoring, duplicates, versions and rejected values.

These read the bronze form of the feeds directly, so they also see the rows
that deduplication discards and the values a validated build would reject.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.parse import money_in_range, to_date, to_int, to_timestamp
from ledgerlake.plans.silver import (
    add_row_flags,
    clean_accounts,
    clean_customers,
    clean_transactions,
    latest_transaction_versions,
    parse_branches,
    parse_transactions,
)
from ledgerlake.schemas import DIM_ACCOUNT, DIM_BRANCH, DIM_CUSTOMER, FACT_TRANSACTION, FEEDS, TableSpec
from ledgerlake.sources.tables import read_bronze

MICROSECONDS_PER_DAY = 86_400_000_000

# Business time of each feed, as the calendar day it reports on.
_BUSINESS_DAY = {
    "branches": lambda: F.lit(None).cast("date"),
    "customers": lambda: F.to_date(to_timestamp("created_at")),
    "accounts": lambda: to_date("opened_date"),
    "transactions": lambda: F.to_date(to_timestamp("created_at")),
}

# Columns each feed parses to a non-text type, with the parser.
_PARSED_COLUMNS = {
    "branches": [("branch_id", to_int)],
    "customers": [("customer_id", to_int), ("date_of_birth", to_date), ("created_at", to_timestamp),
                  ("updated_at", to_timestamp)],
    "accounts": [("account_id", to_int), ("customer_id", to_int), ("branch_id", to_int),
                 ("opened_date", to_date), ("current_balance", None)],
    "transactions": [("transaction_id", to_int), ("account_id", to_int), ("transaction_date", to_timestamp),
                     ("amount", None), ("created_at", to_timestamp)],
}


def _version(df: DataFrame) -> Column:
    """A raw row as one comparable value: every column except ``source_file``, as text."""
    return F.struct(*[F.col(c) for c in df.columns if c != "source_file"])


def _feeds(spark: SparkSession, tables_dir: str):
    for feed, spec, key in FEEDS:
        yield feed, read_bronze(spark, tables_dir, spec.name), key


# ---------------------------------------------------------------- transforms

def lineage_summary(feed: str, bronze: DataFrame, key: str) -> DataFrame:
    """Per delivered file: records, records without a key, distinct integer keys, business-day range."""
    day = _BUSINESS_DAY[feed]()
    return bronze.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col(key).isNull()).alias("keyless_records"),
        F.count_distinct(to_int(key)).alias("distinct_keys"),
        F.min(day).alias("first_record_day"),
        F.max(day).alias("last_record_day"),
    ).select(F.lit(feed).alias("feed"), "*")


def duplicate_keys(feed: str, bronze: DataFrame, key: str) -> DataFrame:
    """Integer keys delivered in two or more raw rows, with distinct versions and files."""
    keyed = bronze.withColumn("_key", to_int(key)).where(F.col("_key").isNotNull())
    version = _version(bronze)
    grouped = keyed.groupBy("_key").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct(version).alias("distinct_versions"),
        F.count_distinct("source_file").alias("files"),
    )
    return grouped.where(F.col("raw_rows") >= 2).select(
        F.lit(feed).alias("feed"), F.col("_key").alias("key_id"), "raw_rows", "distinct_versions", "files")


def version_history(bronze_customers: DataFrame) -> DataFrame:
    """Per customer: versions delivered, undated versions, update-time range, and the version kept."""
    version = _version(bronze_customers)
    keyed = bronze_customers.withColumn("customer_id_int", to_int("customer_id")).where(
        F.col("customer_id_int").isNotNull())
    stats = keyed.groupBy("customer_id_int").agg(
        F.count_distinct(version).alias("versions"),
        F.count_distinct(F.when(F.col("updated_at").isNull(), version)).alias("undated_versions"),
        F.min(to_timestamp("updated_at")).alias("first_updated_at"),
        F.max(to_timestamp("updated_at")).alias("last_updated_at"),
    ).withColumnRenamed("customer_id_int", "customer_id")
    kept = clean_customers(bronze_customers).select(
        "customer_id", F.col("customer_updated_at").isNull().alias("kept_undated"),
        F.col("kyc_status").alias("kept_kyc_status"))
    return stats.join(kept, "customer_id").select(
        "customer_id", "versions", "undated_versions", "first_updated_at", "last_updated_at", "kept_undated",
        "kept_kyc_status")


def dedup_losers(bronze_transactions: DataFrame) -> DataFrame:
    """Raw transaction versions displaced by deduplication, against the version kept.

    The kept version is chosen exactly as the fact build chooses it (a top-1
    per id, limited before the shuffle); losers are the other distinct versions,
    found by an anti-join, so no id's versions are ever sorted in one task.
    """
    cleaned = add_row_flags(parse_transactions(bronze_transactions, keep_raw=False)
                            .where(F.col("transaction_id").isNotNull())).distinct()
    winners = latest_transaction_versions(cleaned)
    version_cols = cleaned.columns
    same = [cleaned[c].eqNullSafe(winners[c]) for c in version_cols]
    cond = same[0]
    for c in same[1:]:
        cond = cond & c
    losing = cleaned.join(winners, cond, "left_anti")
    kept = winners.select(
        "transaction_id", F.col("transaction_created_at").alias("kept_created_at"),
        F.col("amount").alias("kept_amount"),
        (F.col("is_valid_amount") & F.col("is_valid_currency")).alias("_kept_ok"))
    losers = losing.select(
        "transaction_id", F.col("transaction_created_at").alias("loser_created_at"),
        F.col("amount").alias("loser_amount"),
        (F.col("is_valid_amount") & F.col("is_valid_currency")).alias("_loser_ok"))
    return losers.join(kept, "transaction_id").select(
        "transaction_id", "loser_created_at", "loser_amount", "kept_created_at", "kept_amount",
        (F.col("_loser_ok") & ~F.col("_kept_ok")).alias("displaced_valid"))


def late_arrivals(bronze_transactions: DataFrame) -> DataFrame:
    """Per delivered file: keyed rows, rows created more than a day after they happened, worst delay."""
    keyed = bronze_transactions.where(F.col("transaction_id").isNotNull())
    delay = F.timestamp_diff("MICROSECOND", to_timestamp("transaction_date"), to_timestamp("created_at"))
    rows = keyed.select("source_file", delay.alias("_delay"))
    late = F.col("_delay") > F.lit(MICROSECONDS_PER_DAY)
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, F.floor(F.col("_delay") / F.lit(MICROSECONDS_PER_DAY)))).cast("int").alias("max_delay_days"),
    )


def malformed_values(feed: str, bronze: DataFrame, key: str) -> DataFrame:
    """Every non-NULL raw value of a keyed row that its silver type rejects (repeats kept)."""
    keyed = bronze.where(F.col(key).isNotNull())
    checks = []
    for column, parser in _PARSED_COLUMNS[feed]:
        raw = F.col(column)
        parsed = parser(raw) if parser is not None else F.when(money_in_range(raw), F.trim(raw).try_cast("decimal(18,2)"))
        checks.append(F.struct(F.lit(column).alias("column_name"), raw.alias("raw_value"),
                               (raw.isNotNull() & parsed.isNull()).alias("bad")))
    exploded = keyed.select("source_file", F.col(key).alias("raw_id"), F.explode(F.array(*checks)).alias("c"))
    return exploded.where(F.col("c.bad")).select(
        F.lit(feed).alias("feed"), "source_file", "raw_id", "c.column_name", "c.raw_value")


def _violations_of(spec: TableSpec, output: DataFrame, raw_money: dict[str, str]) -> DataFrame:
    """Duplicate keys, over-long text and out-of-range money in one unvalidated silver output."""
    key = spec.key[0]
    key_text = F.col(key).cast("string")
    duplicates = output.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1).select(
        F.lit(spec.name).alias("table_name"), key_text.alias("key_value"), F.lit(key).alias("column_name"),
        F.lit("duplicate_key").alias("rule"), F.col("count").cast("string").alias("detail"))
    checks = [F.struct(F.lit(c).alias("column_name"), F.lit("too_long").alias("rule"), F.col(c).alias("detail"),
                       (F.length(F.col(c)) > F.lit(n)).alias("bad")) for c, n in spec.max_length.items()]
    checks += [F.struct(F.lit(c).alias("column_name"), F.lit("out_of_range").alias("rule"),
                        F.col(raw).alias("detail"), (money_in_range(F.col(raw)) == F.lit(False)).alias("bad"))
               for c, raw in raw_money.items()]
    per_value = output.select(key_text.alias("key_value"), F.explode(F.array(*checks)).alias("c")).where(
        F.col("c.bad")).select(F.lit(spec.name).alias("table_name"), "key_value", "c.column_name", "c.rule",
                               "c.detail")
    return duplicates.unionByName(per_value)


def _null_keys(spec: TableSpec, bronze: DataFrame, raw_key: str) -> DataFrame:
    """One row if ids of keyed raw rows don't parse, so that output keys would be NULL, with the first such id.

    ``malformed_values`` lists them all.
    """
    return bronze.where(F.col(raw_key).isNotNull() & to_int(raw_key).isNull()).groupBy(
        F.lit(spec.name).alias("table_name")).agg(F.min(raw_key).alias("detail")).select(
        "table_name", F.lit(None).cast("string").alias("key_value"), F.lit(spec.key[0]).alias("column_name"),
        F.lit("not_null").alias("rule"), "detail")


def constraint_breaches(branches: DataFrame, customers: DataFrame, accounts: DataFrame,
                        transactions: DataFrame) -> DataFrame:
    """Every breach of the silver tables' declared constraints, from unvalidated builds of them."""
    dims = [
        (DIM_BRANCH, parse_branches(branches).drop("_raw_branch_id").distinct(), {}, branches, "branch_id"),
        (DIM_CUSTOMER, clean_customers(customers, validate=False), {}, customers, "customer_id"),
        (DIM_ACCOUNT, clean_accounts(accounts, validate=False), {"current_balance": "_raw_current_balance"},
         accounts, "account_id"),
    ]
    account_keys = clean_accounts(accounts, validate=False).select("account_id")
    fact = clean_transactions(transactions, account_keys, validate=False)
    dims.append((FACT_TRANSACTION, fact, {"amount": "_raw_amount"}, transactions, "transaction_id"))
    result = None
    for spec, output, money, bronze, raw_key in dims:
        part = _violations_of(spec, output, money).unionByName(_null_keys(spec, bronze, raw_key))
        result = part if result is None else result.unionByName(part)
    return result


# ---------------------------------------------------------------- jobs over a data folder

def _union(frames) -> DataFrame:
    result = None
    for df in frames:
        result = df if result is None else result.unionByName(df)
    return result


def feed_lineage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _union(lineage_summary(f, df, k) for f, df, k in _feeds(spark, tables_dir))


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _union(duplicate_keys(f, df, k) for f, df, k in _feeds(spark, tables_dir))


def customer_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return version_history(read_bronze(spark, tables_dir, "customers_raw"))


def transaction_dedup_losers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_losers(read_bronze(spark, tables_dir, "transactions_raw"))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrivals(read_bronze(spark, tables_dir, "transactions_raw"))


def malformed_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _union(malformed_values(f, df, k) for f, df, k in _feeds(spark, tables_dir))


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return constraint_breaches(*(read_bronze(spark, tables_dir, s.name) for _, s, _ in FEEDS))
