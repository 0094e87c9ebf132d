"""Bronze to silver: typed, deduplicated dimensions and the transaction fact.

Each ``clean_*`` function takes bronze DataFrames (all text, NA tokens as NULL)
and returns the silver table without its load-time audit columns; ``with_audit``
adds them.  Every keyed row is validated, including versions that lose the
deduplication: a value that fails to parse or text over its length limit
raises :class:`~pyspark.errors.PySparkException` while the job runs, so a
failing build never reaches the publishing step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.parse import to_date, to_int, to_money, to_timestamp
from ledgerlake.functions.text import default_if_blank, is_valid_email, normalize_code, standardize, title_case
from ledgerlake.functions.vocab import (
    ACCOUNT_STATUS,
    ACCOUNT_TYPE,
    KYC_STATUS,
    TRANSACTION_TYPE,
    UNKNOWN,
    UNKNOWN_CUSTOMER,
    VALID_CURRENCIES,
)
from ledgerlake.operators.dedup import latest_per_key, one_per_key
from ledgerlake.operators.lookup import flag_exists
from ledgerlake.operators.quality import fail_if_any, fail_rows, length_failures, parse_failures, problems
from ledgerlake.schemas import DIM_ACCOUNT, DIM_BRANCH, DIM_CUSTOMER, FACT_TRANSACTION, TableSpec
from ledgerlake.sources.tables import read_bronze


def with_audit(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Stamp the load-time audit columns the table declares and conform to its schema."""
    now = F.localtimestamp()
    stamped = df.withColumns({c: now for c in ("created_at", "updated_at") if c in spec.column_names})
    return spec.conform(stamped)


def _validated(df: DataFrame, spec: TableSpec, raw_pairs: list[tuple[str, str]], raw_key: str,
               carrier: str) -> DataFrame:
    """Fail on malformed values and over-long text; drop the raw helper columns.

    ``carrier`` is a column that deduplication reads.  Rows without a key are never checked, also when
    the optimizer moves the check before the step that leaves them out.
    """
    checks = parse_failures(raw_pairs) + length_failures(spec.max_length)
    issues = df.withColumn("_issue", problems(checks))
    message = F.concat(F.lit(f"{spec.name}: row with id '"), F.col(raw_key), F.lit("' fails: "), F.col("_issue"))
    checked = fail_rows(issues, F.col(raw_key).isNotNull() & (F.col("_issue") != F.lit("")), message, carrier)
    return checked.drop(*({raw for raw, _ in raw_pairs} | {raw_key, "_issue"}))


# ---------------------------------------------------------------- branches

BRANCH_RAW_PAIRS = [("_raw_branch_id", "branch_id")]

def parse_branches(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keyed branch rows, every field cleaned; one output row per raw row.

    Here and in the other feeds, columns named in ``keep`` are passed on as they are.
    """
    keyed = bronze.where(F.col("branch_id").isNotNull())
    return keyed.select(
        *keep, F.col("branch_id").alias("_raw_branch_id"),
        to_int("branch_id").alias("branch_id"),
        normalize_code("branch_code").alias("branch_code"),
        title_case(F.trim("branch_name")).alias("branch_name"),
        title_case(F.trim("city")).alias("city"),
        title_case(F.trim("province")).alias("province"),
    )


def clean_branches(bronze: DataFrame) -> DataFrame:
    """One typed row per integer branch id.

    Codes are trimmed and upper-cased; names, cities and provinces are title
    cased.  Whole-row duplicates collapse; an id that still has two different
    rows fails the job.
    """
    cleaned = parse_branches(bronze).withColumn("_raw_key", F.col("_raw_branch_id"))
    valid = _validated(cleaned, DIM_BRANCH, BRANCH_RAW_PAIRS, "_raw_key", "branch_code").distinct()
    versions = F.count(F.lit(1)).over(Window.partitionBy("branch_id"))
    counted = valid.withColumn("_versions", versions)
    message = F.concat(F.lit("dim_branch: branch id "), F.col("branch_id").cast("string"),
                       F.lit(" has conflicting rows"))
    return fail_if_any(counted, F.col("_versions") > 1, message).drop("_versions")


# ---------------------------------------------------------------- customers

CUSTOMER_RAW_PAIRS = [
    ("_raw_customer_id", "customer_id"),
    ("_raw_date_of_birth", "date_of_birth"),
    ("_raw_created_at", "customer_created_at"),
    ("_raw_updated_at", "customer_updated_at"),
]


def parse_customers(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keyed customer rows, every field cleaned; one output row per raw row."""
    keyed = bronze.where(F.col("customer_id").isNotNull())
    return keyed.select(
        *keep,
        F.col("customer_id").alias("_raw_customer_id"),
        F.col("date_of_birth").alias("_raw_date_of_birth"),
        F.col("created_at").alias("_raw_created_at"),
        F.col("updated_at").alias("_raw_updated_at"),
        to_int("customer_id").alias("customer_id"),
        normalize_code("customer_code").alias("customer_code"),
        default_if_blank(title_case(F.trim("full_name")), UNKNOWN_CUSTOMER).alias("full_name"),
        title_case(F.trim("gender")).alias("gender"),
        to_date("date_of_birth").alias("date_of_birth"),
        F.trim("email").alias("email"),
        F.trim("phone_number").alias("phone_number"),
        title_case(F.trim("city")).alias("city"),
        standardize("kyc_status", KYC_STATUS).alias("kyc_status"),
        to_timestamp("created_at").alias("customer_created_at"),
        to_timestamp("updated_at").alias("customer_updated_at"),
        is_valid_email("email").alias("is_valid_email"),
    )


# Columns that break ties between versions, in schema order.
CUSTOMER_TIES = ["customer_code", "full_name", "gender", "date_of_birth", "email", "phone_number", "city",
                 "kyc_status", "customer_created_at", "is_valid_email"]


def validated_customers(bronze: DataFrame) -> DataFrame:
    """All keyed customer rows, cleaned, failing the job on malformed values."""
    parsed = parse_customers(bronze).withColumn("_raw_key", F.col("_raw_customer_id"))
    return _validated(parsed, DIM_CUSTOMER, CUSTOMER_RAW_PAIRS, "_raw_key", "customer_updated_at")


def latest_customer_versions(cleaned: DataFrame) -> DataFrame:
    """Per customer id, the version with the greatest update time (an undated version wins)."""
    return latest_per_key(cleaned, "customer_id", "customer_updated_at", CUSTOMER_TIES)


def clean_customers(bronze: DataFrame, validate: bool = True) -> DataFrame:
    """The latest version of every customer, with an email validity flag.

    With ``validate=False`` nothing is checked and the ``_raw_*`` text is kept,
    for reports on what a validated build would reject.
    """
    if not validate:
        return latest_customer_versions(parse_customers(bronze).where(F.col("customer_id").isNotNull()))
    return latest_customer_versions(validated_customers(bronze))


# ---------------------------------------------------------------- accounts

ACCOUNT_RAW_PAIRS = [
    ("_raw_account_id", "account_id"),
    ("_raw_customer_id", "customer_id"),
    ("_raw_branch_id", "branch_id"),
    ("_raw_opened_date", "opened_date"),
    ("_raw_current_balance", "current_balance"),
]


def parse_accounts(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keyed account rows, every field cleaned; one output row per raw row."""
    keyed = bronze.where(F.col("account_id").isNotNull())
    balance = to_money("current_balance")
    return keyed.select(
        *keep,
        F.col("account_id").alias("_raw_account_id"),
        F.col("customer_id").alias("_raw_customer_id"),
        F.col("branch_id").alias("_raw_branch_id"),
        F.col("opened_date").alias("_raw_opened_date"),
        F.col("current_balance").alias("_raw_current_balance"),
        to_int("account_id").alias("account_id"),
        normalize_code("account_number").alias("account_number"),
        to_int("customer_id").alias("customer_id"),
        to_int("branch_id").alias("branch_id"),
        standardize("account_type", ACCOUNT_TYPE).alias("account_type"),
        standardize("account_status", ACCOUNT_STATUS).alias("account_status"),
        to_date("opened_date").alias("opened_date"),
        balance.alias("current_balance"),
        F.coalesce(balance < F.lit(0), F.lit(False)).alias("is_negative_balance"),
    )


ACCOUNT_TIES = ["account_number", "customer_id", "branch_id", "account_type", "account_status", "opened_date",
                "current_balance", "is_negative_balance"]


def clean_accounts(bronze: DataFrame, validate: bool = True) -> DataFrame:
    """One typed row per integer account id; parents are not checked.

    With ``validate=False`` nothing is checked and the ``_raw_*`` text is kept.
    """
    parsed = parse_accounts(bronze)
    if not validate:
        return one_per_key(parsed.where(F.col("account_id").isNotNull()), "account_id", ACCOUNT_TIES)
    valid = _validated(parsed.withColumn("_raw_key", F.col("_raw_account_id")), DIM_ACCOUNT,
                       ACCOUNT_RAW_PAIRS, "_raw_key", ACCOUNT_TIES[0])
    return one_per_key(valid, "account_id", ACCOUNT_TIES)


# ---------------------------------------------------------------- transactions

TRANSACTION_RAW_PAIRS = [
    ("_raw_transaction_id", "transaction_id"),
    ("_raw_account_id", "account_id"),
    ("_raw_transaction_date", "transaction_date"),
    ("_raw_amount", "amount"),
    ("_raw_created_at", "transaction_created_at"),
]


def parse_transactions(bronze: DataFrame, keep_raw: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keyed transaction rows, every field cleaned; one output row per raw row.

    With ``keep_raw`` the raw text of parsed fields is kept in ``_raw_*`` columns.
    """
    keyed = bronze.where(F.col("transaction_id").isNotNull())
    raw = [F.col(src).alias(dst) for dst, src in (
        ("_raw_transaction_id", "transaction_id"), ("_raw_account_id", "account_id"),
        ("_raw_transaction_date", "transaction_date"), ("_raw_amount", "amount"),
        ("_raw_created_at", "created_at"))] if keep_raw else []
    return keyed.select(
        *raw, *keep,
        to_int("transaction_id").alias("transaction_id"),
        normalize_code("transaction_reference").alias("transaction_reference"),
        to_int("account_id").alias("account_id"),
        to_timestamp("transaction_date").alias("transaction_date"),
        standardize("transaction_type", TRANSACTION_TYPE).alias("transaction_type"),
        to_money("amount").alias("amount"),
        normalize_code("currency").alias("currency"),
        default_if_blank(title_case(F.trim("channel")), UNKNOWN).alias("channel"),
        default_if_blank(F.trim("merchant_name"), UNKNOWN).alias("merchant_name"),
        to_timestamp("created_at").alias("transaction_created_at"),
    )


def add_row_flags(df: DataFrame) -> DataFrame:
    """The flags that depend on the row alone: positive amount and an accepted currency."""
    return df.withColumns({
        "is_valid_amount": F.coalesce(F.col("amount") > F.lit(0), F.lit(False)),
        "is_valid_currency": F.coalesce(F.col("currency").isin(*VALID_CURRENCIES), F.lit(False)),
    })


def validated_transactions(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """All keyed transaction rows, cleaned, failing the job on malformed values."""
    parsed = parse_transactions(bronze, keep=keep).withColumn("_raw_key", F.col("_raw_transaction_id"))
    return _validated(parsed, FACT_TRANSACTION, TRANSACTION_RAW_PAIRS, "_raw_key", "transaction_created_at")


TRANSACTION_TIES = ["transaction_reference", "account_id", "transaction_date", "transaction_type", "amount",
                    "currency", "channel", "merchant_name"]


def latest_transaction_versions(cleaned: DataFrame) -> DataFrame:
    """Per transaction id, the version with the greatest creation time (an undated version wins)."""
    return latest_per_key(cleaned, "transaction_id", "transaction_created_at", TRANSACTION_TIES)


def clean_transactions(bronze: DataFrame, account_keys: DataFrame, validate: bool = True) -> DataFrame:
    """The latest version of every transaction, with account, amount and currency flags.

    Deduplication runs before the account lookup, so the join sees one row per
    transaction; this is safe because account ids are unique in the dimension.
    With ``validate=False`` nothing is checked and the ``_raw_*`` text is kept.
    """
    if validate:
        latest = latest_transaction_versions(validated_transactions(bronze))
    else:
        parsed = parse_transactions(bronze)
        latest = latest_transaction_versions(parsed.where(F.col("transaction_id").isNotNull()))
    flagged = flag_exists(latest, account_keys.select("account_id"), "account_id", "is_valid_account")
    return add_row_flags(flagged)


# ---------------------------------------------------------------- jobs over a data folder

def dim_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The branch dimension built from the ``branches_raw`` feed."""
    return with_audit(clean_branches(read_bronze(spark, tables_dir, "branches_raw")), DIM_BRANCH)


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension built from the ``customers_raw`` feed."""
    return with_audit(clean_customers(read_bronze(spark, tables_dir, "customers_raw")), DIM_CUSTOMER)


def dim_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account dimension built from the ``accounts_raw`` feed."""
    return with_audit(clean_accounts(read_bronze(spark, tables_dir, "accounts_raw")), DIM_ACCOUNT)


def fact_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction fact built from ``transactions_raw``, flagged against the account dimension."""
    accounts = clean_accounts(read_bronze(spark, tables_dir, "accounts_raw"))
    fact = clean_transactions(read_bronze(spark, tables_dir, "transactions_raw"), accounts)
    return with_audit(fact, FACT_TRANSACTION)


def silver_tables(spark: SparkSession, tables_dir: str, look_up_accounts: bool = True) -> dict[str, DataFrame]:
    """All four silver tables (without audit columns) built from the feeds of ``tables_dir``.

    Jobs that join their transaction totals to the accounts (inner match) need no lookup before that:
    without ``look_up_accounts``, is_valid_account only says that a transaction names an account.
    """
    accounts = clean_accounts(read_bronze(spark, tables_dir, "accounts_raw"))
    transactions = read_bronze(spark, tables_dir, "transactions_raw")
    if look_up_accounts:
        fact = clean_transactions(transactions, accounts)
    else:
        fact = add_row_flags(latest_transaction_versions(validated_transactions(transactions)).withColumn(
            "is_valid_account", F.col("account_id").isNotNull()))
    return {
        "dim_branch": clean_branches(read_bronze(spark, tables_dir, "branches_raw")),
        "dim_customer": clean_customers(read_bronze(spark, tables_dir, "customers_raw")),
        "dim_account": accounts,
        "fact_transaction": fact,
    }
