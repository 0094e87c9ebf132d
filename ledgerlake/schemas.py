"""Table contracts of the warehouse: columns and types, keys, text length limits.

Silver and gold tables carry load-time audit columns (``created_at`` and, on
dimensions, ``updated_at``).  Business times taken from the feeds are renamed
(``customer_created_at``, ``transaction_created_at``) so they never clash.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableSpec:
    name: str
    layer: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    money: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns)

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns by name, in order, cast to their declared types."""
        return df.select([F.col(c).cast(t).alias(c) for c, t in self.columns])


def _text(*names: str) -> tuple[tuple[str, str], ...]:
    return tuple((n, "string") for n in names)


_LINEAGE = (("source_file", "string"), ("ingestion_timestamp", "timestamp_ntz"))

BRANCHES_RAW = TableSpec(
    "branches_raw", "bronze",
    _text("branch_id", "branch_code", "branch_name", "city", "province") + _LINEAGE,
)
CUSTOMERS_RAW = TableSpec(
    "customers_raw", "bronze",
    _text("customer_id", "customer_code", "full_name", "gender", "date_of_birth", "email",
          "phone_number", "city", "kyc_status", "created_at", "updated_at") + _LINEAGE,
)
ACCOUNTS_RAW = TableSpec(
    "accounts_raw", "bronze",
    _text("account_id", "account_number", "customer_id", "branch_id", "account_type",
          "account_status", "opened_date", "current_balance") + _LINEAGE,
)
TRANSACTIONS_RAW = TableSpec(
    "transactions_raw", "bronze",
    _text("transaction_id", "transaction_reference", "account_id", "transaction_date",
          "transaction_type", "amount", "currency", "channel", "merchant_name", "created_at") + _LINEAGE,
)

DIM_BRANCH = TableSpec(
    "dim_branch", "silver",
    (("branch_id", "int"), ("branch_code", "string"), ("branch_name", "string"), ("city", "string"),
     ("province", "string"), ("created_at", "timestamp_ntz"), ("updated_at", "timestamp_ntz")),
    key=("branch_id",),
    max_length={"branch_code": 20, "branch_name": 150, "city": 100, "province": 100},
)
DIM_CUSTOMER = TableSpec(
    "dim_customer", "silver",
    (("customer_id", "int"), ("customer_code", "string"), ("full_name", "string"), ("gender", "string"),
     ("date_of_birth", "date"), ("email", "string"), ("phone_number", "string"), ("city", "string"),
     ("kyc_status", "string"), ("customer_created_at", "timestamp_ntz"),
     ("customer_updated_at", "timestamp_ntz"), ("is_valid_email", "boolean"),
     ("created_at", "timestamp_ntz"), ("updated_at", "timestamp_ntz")),
    key=("customer_id",),
    max_length={"customer_code": 30, "full_name": 150, "gender": 20, "email": 150,
                "phone_number": 100, "city": 100, "kyc_status": 30},
)
DIM_ACCOUNT = TableSpec(
    "dim_account", "silver",
    (("account_id", "int"), ("account_number", "string"), ("customer_id", "int"), ("branch_id", "int"),
     ("account_type", "string"), ("account_status", "string"), ("opened_date", "date"),
     ("current_balance", "decimal(18,2)"), ("is_negative_balance", "boolean"),
     ("created_at", "timestamp_ntz"), ("updated_at", "timestamp_ntz")),
    key=("account_id",),
    max_length={"account_number": 50, "account_type": 50, "account_status": 50},
    money=("current_balance",),
)
FACT_TRANSACTION = TableSpec(
    "fact_transaction", "silver",
    (("transaction_id", "int"), ("transaction_reference", "string"), ("account_id", "int"),
     ("transaction_date", "timestamp_ntz"), ("transaction_type", "string"), ("amount", "decimal(18,2)"),
     ("currency", "string"), ("channel", "string"), ("merchant_name", "string"),
     ("transaction_created_at", "timestamp_ntz"), ("is_valid_account", "boolean"),
     ("is_valid_amount", "boolean"), ("is_valid_currency", "boolean"), ("created_at", "timestamp_ntz")),
    key=("transaction_id",),
    max_length={"transaction_reference": 50, "transaction_type": 50, "currency": 10, "channel": 50,
                "merchant_name": 150},
    money=("amount",),
)

DAILY_TRANSACTION_SUMMARY = TableSpec(
    "daily_transaction_summary", "gold",
    (("transaction_date", "date"), ("branch_name", "string"), ("account_type", "string"),
     ("transaction_type", "string"), ("transaction_count", "int"), ("total_amount", "decimal(18,2)"),
     ("average_amount", "decimal(18,2)"), ("created_at", "timestamp_ntz")),
    max_length={"branch_name": 150, "account_type": 50, "transaction_type": 50},
)
CUSTOMER_360 = TableSpec(
    "customer_360", "gold",
    (("customer_id", "int"), ("customer_code", "string"), ("full_name", "string"), ("city", "string"),
     ("kyc_status", "string"), ("total_accounts", "int"), ("active_accounts", "int"),
     ("total_balance", "decimal(18,2)"), ("total_transactions", "int"),
     ("total_transaction_amount", "decimal(18,2)"), ("last_transaction_date", "timestamp_ntz"),
     ("customer_segment", "string"), ("created_at", "timestamp_ntz")),
    key=("customer_id",),
    max_length={"customer_code": 30, "full_name": 150, "city": 100, "kyc_status": 30, "customer_segment": 50},
)
BRANCH_PERFORMANCE_SUMMARY = TableSpec(
    "branch_performance_summary", "gold",
    (("branch_id", "int"), ("branch_name", "string"), ("city", "string"), ("total_customers", "int"),
     ("total_accounts", "int"), ("total_balance", "decimal(18,2)"), ("total_transactions", "int"),
     ("total_transaction_amount", "decimal(18,2)"), ("created_at", "timestamp_ntz")),
    max_length={"branch_name": 150, "city": 100},
)

BRONZE_TABLES = (BRANCHES_RAW, CUSTOMERS_RAW, ACCOUNTS_RAW, TRANSACTIONS_RAW)
SILVER_TABLES = (DIM_BRANCH, DIM_CUSTOMER, DIM_ACCOUNT, FACT_TRANSACTION)
GOLD_TABLES = (DAILY_TRANSACTION_SUMMARY, CUSTOMER_360, BRANCH_PERFORMANCE_SUMMARY)

# The feed name used in reports, and the id column of each bronze table.
FEEDS = (
    ("branches", BRANCHES_RAW, "branch_id"),
    ("customers", CUSTOMERS_RAW, "customer_id"),
    ("accounts", ACCOUNTS_RAW, "account_id"),
    ("transactions", TRANSACTIONS_RAW, "transaction_id"),
)
