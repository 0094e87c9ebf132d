"""Marts and trend reports stay exact when one account carries about half of all transactions.

The skewed feed is the small sample feed plus a re-keyed copy of every keyed
transaction pointed at a single account (made up for the test), so one
account, its customer and its branch hold about half of the rows.  The
jobs run with adaptive skew-join splitting forced on and broadcasts limited to
explicit hints, and must still equal the reference SQL.
"""

from __future__ import annotations

import os

import pandas as pd
import pytest

from ledgerlake.plans import gold, silver, trends
from ledgerlake.plans import trends_sql as T
from ledgerlake.plans import warehouse_sql as W
from tests.compare import assert_matches_sql

RAW = ("branches_raw", "customers_raw", "accounts_raw", "transactions_raw")

SKEW_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    # A partition is split between the map tasks that wrote it, so several must have done so.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def skewed_dir(small_dir, tmp_path_factory):
    out = tmp_path_factory.mktemp("skewed")
    for name in RAW[:3]:
        pd.read_parquet(os.path.join(small_dir, f"{name}.parquet")).to_parquet(out / f"{name}.parquet")
    accounts = pd.read_parquet(os.path.join(small_dir, "accounts_raw.parquet"))
    usable = accounts[accounts["account_id"].str.fullmatch(r"\d+", na=False)
                      & accounts["branch_id"].str.fullmatch(r"\d+", na=False)
                      & accounts["customer_id"].str.fullmatch(r"\d+", na=False)]
    hot = usable["account_id"].iloc[0]
    txns = pd.read_parquet(os.path.join(small_dir, "transactions_raw.parquet"))
    # Only rows the feed keys are copied: a row without a usable id is never validated.
    copies = txns[txns["transaction_id"].str.strip().str.fullmatch(r"\d+", na=False)].copy()
    copies["account_id"] = hot
    copies["transaction_id"] = [str(10_000_000 + i) for i in range(len(copies))]
    copies["transaction_reference"] = [f"hot{i:010d}" for i in range(len(copies))]
    pd.concat([txns, copies], ignore_index=True).to_parquet(out / "transactions_raw.parquet")
    return str(out)


@pytest.fixture()
def skew_session(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_account_holds_a_third_of_the_rows(spark, skewed_dir):
    txns = spark.read.parquet(os.path.join(skewed_dir, "transactions_raw.parquet"))
    top = txns.groupBy("account_id").count().orderBy("count", ascending=False).first()["count"]
    assert top * 3 >= txns.count()


@pytest.mark.parametrize("job,sql", [
    (gold.daily_summary, W.DAILY_TRANSACTION_SUMMARY_SQL),
    (gold.customer_mart, W.CUSTOMER_360_SQL),
    (gold.branch_mart, W.BRANCH_PERFORMANCE_SUMMARY_SQL),
    (trends.branch_channel_mix, T.BRANCH_CHANNEL_MIX_SQL),
    (trends.province_daily_volume_trend, T.PROVINCE_DAILY_VOLUME_TREND_SQL),
    (trends.customer_volume_drop_report, T.CUSTOMER_VOLUME_DROP_REPORT_SQL),
], ids=["daily_summary", "customer_mart", "branch_mart", "branch_channel_mix", "province_trend",
        "volume_drops"])
def test_matches_reference_sql_under_skew(skew_session, skewed_dir, job, sql):
    assert_matches_sql(job(skew_session, skewed_dir), sql, skewed_dir)


def test_busy_account_is_split_over_tasks(skew_session, skewed_dir):
    fact = silver.fact_transaction(skew_session, skewed_dir)
    assert_matches_sql(fact, W.FACT_TRANSACTION_SQL, skewed_dir)
    fact = silver.fact_transaction(skew_session, skewed_dir)
    fact.collect()
    assert "SortMergeJoin(skew=true)" in fact._jdf.queryExecution().executedPlan().toString()


def test_marts_total_each_account_before_moving_its_transactions(spark, small_dir):
    plan = gold.customer_mart(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    lines = [line.strip(" :+-*()0123456789") for line in plan.splitlines()]
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "transactions_raw" in line)
    moved = max(i for i, line in enumerate(lines[:scan]) if line.startswith("Exchange hashpartitioning(account_id"))
    assert lines[moved + 1].startswith("HashAggregate(keys=[account_id") and "partial_count" in lines[moved + 1]
