"""Single cleaning rules, the golden run from dirty feeds to the marts, and failure cases."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerlake.functions.parse import null_if_na, to_date, to_int, to_money, to_timestamp
from ledgerlake.functions.text import is_valid_email, standardize, title_case, default_if_blank
from ledgerlake.functions.vocab import ACCOUNT_TYPE
from ledgerlake.plans import gold, silver
from ledgerlake.plans.feed_reports import constraint_breaches, late_arrivals
from tests.rows import feed, golden


def one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_title_case(spark):
    out = one(spark, title_case, ["o'brien mary-jane e_bank 3RD st.john ATM", "", None])
    assert out == ["O'Brien Mary-Jane E_Bank 3rd St.John Atm", "", None]


def test_blank_name_default(spark):
    def expr(c):
        return default_if_blank(title_case(F.trim(c)), "Unknown Customer")

    assert one(spark, expr, [None, "", "   "]) == ["Unknown Customer"] * 3


def test_account_type_vocabulary(spark):
    assert one(spark, lambda c: standardize(c, ACCOUNT_TYPE), [" SAVING ", "fixed_deposit", None]) == [
        "Savings", "Unknown", "Unknown"]


def test_integer_parsing(spark):
    assert one(spark, to_int, ["007", " 7 ", "1.5", "2147483648", "  ", None]) == [7, 7, None, None, None, None]


def test_money_parsing(spark):
    assert one(spark, to_money, ["1.005", "-1.005", "1e3", "1,000"]) == [
        Decimal("1.01"), Decimal("-1.01"), Decimal("1000.00"), None]


def test_date_parsing(spark):
    out = one(spark, to_date, ["2024-01-05", "2024/01/05", "20240105", "01/05/2024", "2024-02-30", "2024"])
    assert [str(d) if d else None for d in out] == ["2024-01-05"] * 4 + [None, None]


def test_timestamp_ignores_offset(spark):
    out = one(spark, to_timestamp, ["2024-01-05 23:00:00+05:45", "2024-01-05T23:00:00", "2024-01-05 junk"])
    assert out == [datetime(2024, 1, 5, 23, 0), datetime(2024, 1, 5, 23, 0), None]


def test_email_rule(spark):
    out = one(spark, is_valid_email, [" A.b+c@Example.org ", "a@b", "a@b.c", None, "ann@example.org\n"])
    assert out == [True, False, False, False, False]


def test_na_tokens(spark):
    out = one(spark, null_if_na, ["NA", "n/a", "", " NA", " ", "#N/A N/A", "x"])
    assert out == [None, None, None, " NA", " ", None, "x"]


def test_negative_and_valid_amount_flags(spark):
    df = spark.createDataFrame([("-0.004",), ("-0.005",), (None,)], "v string")
    assert [r[0] for r in df.select(F.coalesce(to_money("v") < 0, F.lit(False))).collect()] == [False, True, False]
    df = spark.createDataFrame([("0.004",), ("0.005",), ("0",), (None,)], "v string")
    assert [r[0] for r in df.select(F.coalesce(to_money("v") > 0, F.lit(False))).collect()] == [
        False, True, False, False]


def test_average_is_rounded_from_the_exact_mean(spark):
    rows = [(Decimal("1.01"),)] * 10000 + [(Decimal("1.00"),)] * 10001
    df = spark.createDataFrame(rows, "amount decimal(18,2)")
    out = df.agg(gold.average_amount(F.sum("amount"), F.count(F.lit(1)))).collect()[0][0]
    assert out == Decimal("1.00")


def _silver(spark):
    g = golden(spark)
    accounts = silver.clean_accounts(g["accounts"])
    return {
        "dim_branch": silver.clean_branches(g["branches"]),
        "dim_customer": silver.clean_customers(g["customers"]),
        "dim_account": accounts,
        "fact_transaction": silver.clean_transactions(g["transactions"], accounts),
    }


def test_golden_silver_counts(spark):
    s = _silver(spark)
    assert {k: v.count() for k, v in s.items()} == {
        "dim_branch": 3, "dim_customer": 3, "dim_account": 4, "fact_transaction": 8}


def test_golden_daily_mart(spark):
    s = _silver(spark)
    mart = gold.daily_transaction_summary(s["fact_transaction"], s["dim_account"], s["dim_branch"])
    rows = sorted(tuple(r) for r in mart.select("transaction_date", "branch_name", "account_type",
                                                 "transaction_type", "transaction_count", "total_amount",
                                                 "average_amount").collect())
    assert [(str(r[0]),) + r[1:] for r in rows] == [
        ("2024-04-01", "North-End", "Savings", "Deposit", 2, Decimal("100.01"), Decimal("50.01")),
        ("2024-04-03", "South", "Unknown", "Card Payment", 1, Decimal("20.00"), Decimal("20.00")),
    ]


def test_golden_customer_mart(spark):
    s = _silver(spark)
    mart = gold.customer_360(s["dim_customer"], s["dim_account"], s["fact_transaction"])
    rows = {r["customer_id"]: r for r in mart.collect()}
    assert (rows[1]["full_name"], rows[1]["kyc_status"], rows[1]["total_accounts"], rows[1]["active_accounts"],
            rows[1]["total_balance"], rows[1]["total_transactions"], rows[1]["total_transaction_amount"],
            rows[1]["last_transaction_date"], rows[1]["customer_segment"]) == (
        "Ann O'Neil", "Verified", 2, 1, Decimal("300000.00"), 3, Decimal("105.01"), datetime(2024, 4, 2, 10),
        "High Value")
    assert (rows[2]["full_name"], rows[2]["kyc_status"], rows[2]["total_balance"], rows[2]["total_transactions"],
            rows[2]["customer_segment"]) == ("Unknown Customer", "Unknown", Decimal("100000.00"), 1, "Medium Value")
    assert (rows[3]["total_accounts"], rows[3]["total_balance"], rows[3]["last_transaction_date"],
            rows[3]["customer_segment"]) == (0, Decimal("0.00"), None, "Regular")


def test_golden_branch_mart(spark):
    s = _silver(spark)
    mart = gold.branch_performance_summary(s["dim_branch"], s["dim_account"], s["fact_transaction"])
    rows = sorted(tuple(r) for r in mart.collect())
    assert rows == [
        (1, "North-End", "Alder", 1, 2, Decimal("300000.00"), 3, Decimal("105.01")),
        (2, "South", "Birch", 1, 1, Decimal("10.00"), 1, Decimal("20.00")),
        (3, "East", "Cedar", 0, 0, Decimal("0.00"), 0, Decimal("0.00")),
    ]


def test_conflicting_branch_fails(spark):
    bad = feed(spark, "branches", "branch_id,branch_name\n1,north\n01,south\n")
    with pytest.raises(PySparkException):
        silver.clean_branches(bad).collect()
    with pytest.raises(PySparkException):
        silver.clean_branches(bad).count()


def test_overlong_code_fails_even_when_counting(spark):
    bad = feed(spark, "branches", "branch_id,branch_code\n1," + "x" * 21 + "\n")
    with pytest.raises(PySparkException):
        silver.clean_branches(bad).count()


def test_malformed_kept_or_losing_value_fails(spark):
    bad = feed(spark, "transactions", "transaction_id,amount,created_at\n1,\"1,000\",2024-01-01\n"
                                       "1,5.00,2024-02-01\n")
    with pytest.raises(PySparkException):
        silver.clean_transactions(bad, silver.clean_accounts(feed(spark, "accounts", "account_id\n1\n"))).count()


def test_constraint_report_names_every_breach(spark):
    branches = feed(spark, "branches", "branch_id,branch_code,branch_name\n1,a,north\n01,a,south\n2,"
                    + "x" * 21 + ",east\n")
    customers = feed(spark, "customers", "customer_id,full_name\n5,ann\nxyz,eve\nabc,bob\nabc,joe\n")
    accounts = feed(spark, "accounts", "account_id,current_balance\n9,12345678901234567.00\n")
    transactions = feed(spark, "transactions", "transaction_id,account_id,amount\n3,9,1.00\n")
    rows = {(r["table_name"], r["key_value"], r["column_name"], r["rule"], r["detail"])
            for r in constraint_breaches(branches, customers, accounts, transactions).collect()}
    assert rows == {
        ("dim_branch", "1", "branch_id", "duplicate_key", "2"),
        ("dim_branch", "2", "branch_code", "too_long", "X" * 21),
        ("dim_customer", None, "customer_id", "not_null", "abc"),
        ("dim_account", "9", "current_balance", "out_of_range", "12345678901234567.00"),
    }


def test_a_fraction_over_a_day_is_late(spark):
    rows = feed(spark, "transactions", "transaction_id,transaction_date,created_at\n"
                "1,2024-01-01 00:00:00,2024-01-02 00:00:00\n2,2024-01-01 00:00:00,2024-01-02 00:00:00.5\n")
    assert [tuple(r) for r in late_arrivals(rows).collect()] == [("test.csv", 2, 1, 1)]
