"""Reports on changes over time agree with reference SQL, on ordinary and on odd rows."""

import pytest

from ledgerlake.plans import history
from ledgerlake.plans import history_sql as S
from ledgerlake.plans.silver import clean_accounts, clean_transactions
from tests.compare import assert_matches_sql
from tests.rows import feed

CASES = [
    (history.silver_customer_history, S.CUSTOMER_HISTORY_SQL),
    (history.kyc_status_at_transaction, S.KYC_STATUS_AT_TRANSACTION_SQL),
    (history.monthly_restatement, S.MONTHLY_RESTATEMENT_SQL),
    (history.unusual_amount_alerts, S.UNUSUAL_AMOUNT_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium_dir, job, sql):
    assert_matches_sql(job(spark, medium_dir), sql, medium_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def test_alert_counts_exactly_ninety_days_and_no_equal_times(spark):
    # Made up for the test: an account that moves 1.00 at a time, then 10.00.
    times = ["2024-01-01 11:59:59.999999", "2024-01-01 12:00:00", "2024-01-01 12:00:00", "2024-02-01 00:00:00",
             "2024-03-30 23:59:59", "2024-03-31 11:59:59", "2024-03-31 12:00:00"]
    lines = "".join(f"{i},1,{t},1.00,NPR\n" for i, t in enumerate(times))
    rows = feed(spark, "transactions", "transaction_id,account_id,transaction_date,amount,currency\n" + lines
                + "99,1,2024-03-31 12:00:00,10.00,NPR\n")
    accounts = clean_accounts(feed(spark, "accounts", "account_id\n1\n"))
    alerts = history.unusual_amounts(clean_transactions(rows, accounts), accounts).collect()
    assert [(r["transaction_id"], r["history_count"], str(r["history_average"])) for r in alerts] == [(99, 5, "1.00")]
