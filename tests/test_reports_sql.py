"""Mart-level reports agree with their reference SQL on the sample tables."""

import pytest

from ledgerlake.plans import reports as R
from ledgerlake.plans import reports_sql as S
from tests.compare import assert_matches_sql

CASES = [
    (R.account_portfolio_summary, S.ACCOUNT_PORTFOLIO_SUMMARY_SQL),
    (R.orphan_transactions, S.ORPHAN_TRANSACTIONS_SQL),
    (R.orphan_accounts, S.ORPHAN_ACCOUNTS_SQL),
    (R.negative_balance_accounts, S.NEGATIVE_BALANCE_ACCOUNTS_SQL),
    (R.invalid_email_customers, S.INVALID_EMAIL_CUSTOMERS_SQL),
    (R.customer_segment_counts, S.CUSTOMER_SEGMENT_COUNTS_SQL),
    (R.top_customers_by_volume, S.TOP_CUSTOMERS_BY_VOLUME_SQL),
    (R.branch_volume_ranking, S.BRANCH_VOLUME_RANKING_SQL),
    (R.data_quality_flag_summary, S.DATA_QUALITY_FLAG_SUMMARY_SQL),
    (R.currency_volume_split, S.CURRENCY_VOLUME_SPLIT_SQL),
    (R.merchant_spend_summary, S.MERCHANT_SPEND_SUMMARY_SQL),
    (R.account_inactivity, S.ACCOUNT_INACTIVITY_SQL),
    (R.mart_reconciliation, S.MART_RECONCILIATION_SQL),
    (R.kyc_backlog_aging, S.KYC_BACKLOG_AGING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium_dir, job, sql):
    assert_matches_sql(job(spark, medium_dir), sql, medium_dir)


def test_kyc_backlog_on_odd_rows(spark, odd_dir):
    assert_matches_sql(R.kyc_backlog_aging(spark, odd_dir), S.KYC_BACKLOG_AGING_SQL, odd_dir)
