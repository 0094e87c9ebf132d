"""Small hand-written feeds for rule tests (made up for the tests)."""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.schemas import ACCOUNTS_RAW, BRANCHES_RAW, CUSTOMERS_RAW, TRANSACTIONS_RAW
from ledgerlake.sources.tables import bronze_form

GOLDEN_BRANCHES = """branch_id,branch_code,branch_name,city
1,n01,north-end,alder
01,N01 ,NORTH-END,ALDER
2,s02,south,birch
3,e03,east,cedar
"""

GOLDEN_CUSTOMERS = """customer_id,full_name,kyc_status,updated_at
1,old name,pending,2024-01-01 00:00:00
1,ann o'neil,VERIFIED,2024-02-01 00:00:00
2,dated row,verified,2024-03-01 00:00:00
2,N/A,review,
3,sam lee,rejected,2024-01-01 00:00:00
,no key,verified,2024-01-01 00:00:00
"""

GOLDEN_ACCOUNTS = """account_id,customer_id,branch_id,account_type,account_status,current_balance
10,1,1,saving,active,300050.00
10,1,1,SAVINGS,ACTIVE,300050
11,1,1,current,closed,-50.00
12,2,9,fixed deposit,active,100000.00
13,99,2,loan,dormant,10.00
"""

GOLDEN_TRANSACTIONS = """transaction_id,account_id,transaction_date,transaction_type,amount,currency,created_at
1,10,2024-04-01 09:00:00,deposit,100.00,npr,2024-04-01 09:00:00
2,10,2024-04-01 23:59:59,DEPOSIT,0.01,USD,2024-04-02 00:00:00
3,11,2024-04-02 10:00:00,refund,5.00,NPR,2024-04-02 10:00:00
4,12,2024-04-02 11:00:00,fee,7.00,NPR,2024-04-02 11:00:00
5,13,2024-04-03 12:00:00,card payment,20.00,NPR,2024-04-03 12:00:00
6,10,2024-04-04 08:00:00,withdrawal,40.00,NPR,2024-04-04 08:00:00
6,10,2024-04-04 08:00:00,withdrawal,-40.00,NPR,2024-04-05 08:00:00
7,10,2024-04-05 08:00:00,transfer,9.00,EUR,2024-04-05 08:00:00
8,77,2024-04-05 09:00:00,deposit,9.00,NPR,2024-04-05 09:00:00
"""

SPECS = {"branches": BRANCHES_RAW, "customers": CUSTOMERS_RAW, "accounts": ACCOUNTS_RAW,
         "transactions": TRANSACTIONS_RAW}


def feed(spark: SparkSession, name: str, text: str, source_file: str = "test.csv") -> DataFrame:
    """Parse CSV text into a bronze DataFrame of feed ``name`` (missing columns NULL)."""
    rows = list(csv.DictReader(io.StringIO(text)))
    spec = SPECS[name]
    cols = [c for c in spec.column_names if c not in ("source_file", "ingestion_timestamp")]
    data = [tuple(r.get(c) for c in cols) + (source_file,) for r in rows]
    df = spark.createDataFrame(data, ", ".join(f"{c} string" for c in cols) + ", source_file string")
    return bronze_form(df)


def golden(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        "branches": feed(spark, "branches", GOLDEN_BRANCHES),
        "customers": feed(spark, "customers", GOLDEN_CUSTOMERS),
        "accounts": feed(spark, "accounts", GOLDEN_ACCOUNTS),
        "transactions": feed(spark, "transactions", GOLDEN_TRANSACTIONS),
    }
