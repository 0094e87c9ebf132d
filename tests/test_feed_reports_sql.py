"""Raw-feed reports agree with their reference SQL on the sample tables."""

import pytest

from ledgerlake.plans import feed_reports as R
from ledgerlake.plans import feed_reports_sql as S
from tests.compare import assert_matches_sql

CASES = [
    (R.feed_lineage_summary, S.FEED_LINEAGE_SUMMARY_SQL),
    (R.duplicate_key_report, S.DUPLICATE_KEY_REPORT_SQL),
    (R.customer_version_history, S.CUSTOMER_VERSION_HISTORY_SQL),
    (R.transaction_dedup_losers, S.TRANSACTION_DEDUP_LOSERS_SQL),
    (R.late_arrival_report, S.LATE_ARRIVAL_REPORT_SQL),
    (R.malformed_value_report, S.MALFORMED_VALUE_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium_dir, job, sql):
    assert_matches_sql(job(spark, medium_dir), sql, medium_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    if job is R.customer_version_history:
        pytest.skip("depends on the validated customer build")
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)
