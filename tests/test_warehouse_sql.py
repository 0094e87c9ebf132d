"""The silver and gold jobs agree with their reference SQL on the sample tables."""

import pytest

from ledgerlake.plans import gold, silver
from ledgerlake.plans import warehouse_sql as W
from tests.compare import assert_matches_sql

CASES = [
    (silver.dim_branch, W.DIM_BRANCH_SQL),
    (silver.dim_customer, W.DIM_CUSTOMER_SQL),
    (silver.dim_account, W.DIM_ACCOUNT_SQL),
    (silver.fact_transaction, W.FACT_TRANSACTION_SQL),
    (gold.daily_summary, W.DAILY_TRANSACTION_SUMMARY_SQL),
    (gold.customer_mart, W.CUSTOMER_360_SQL),
    (gold.branch_mart, W.BRANCH_PERFORMANCE_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium_dir, job, sql):
    assert_matches_sql(job(spark, medium_dir), sql, medium_dir)
