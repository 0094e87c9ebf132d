"""Trend reports agree with reference SQL written with correlated subqueries instead of windows."""

import pytest

from ledgerlake.plans import trends
from ledgerlake.plans import trends_sql as S
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("job,sql", [
    (trends.province_daily_volume_trend, S.PROVINCE_DAILY_VOLUME_TREND_SQL),
    (trends.customer_volume_drop_report, S.CUSTOMER_VOLUME_DROP_REPORT_SQL),
    (trends.branch_channel_mix, S.BRANCH_CHANNEL_MIX_SQL),
], ids=["province_daily_volume_trend", "customer_volume_drop_report", "branch_channel_mix"])
def test_matches_reference_sql(spark, medium_dir, job, sql):
    assert_matches_sql(job(spark, medium_dir), sql, medium_dir)


@pytest.mark.parametrize("job,sql", [
    (trends.customer_volume_drop_report, S.CUSTOMER_VOLUME_DROP_REPORT_SQL),
    (trends.branch_channel_mix, S.BRANCH_CHANNEL_MIX_SQL),
], ids=["customer_volume_drop_report", "branch_channel_mix"])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)
