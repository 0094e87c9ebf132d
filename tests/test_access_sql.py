"""Access-audit jobs agree with independently written reference SQL."""

import pytest

from ledgerlake.plans import access as A
from ledgerlake.plans import access_sql as S
from tests.compare import assert_matches_sql

CASES = [
    (A.role_report, S.ROLE_REPORT_SQL),
    (A.schema_owners, S.SCHEMA_OWNERS_SQL),
    (A.role_memberships, S.ROLE_MEMBERSHIPS_SQL),
    (A.current_grants, S.CURRENT_GRANTS_SQL),
    (A.default_grants, S.DEFAULT_GRANTS_SQL),
    (A.role_membership_closure, S.ROLE_MEMBERSHIP_CLOSURE_SQL),
    (A.effective_privileges, S.EFFECTIVE_PRIVILEGES_SQL),
    (A.access_review, S.ACCESS_REVIEW_SQL),
    (A.permitted_columns, S.PERMITTED_COLUMNS_SQL),
    (A.table_grants, S.TABLE_GRANTS_SQL),
    (A.acl_report, S.ACL_REPORT_SQL),
    (A.public_exposure_report, S.PUBLIC_EXPOSURE_REPORT_SQL),
    (A.dangling_grants, S.DANGLING_GRANTS_SQL),
    (A.access_denial_summary, S.ACCESS_DENIAL_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium_dir, job, sql):
    assert_matches_sql(job(spark, medium_dir), sql, medium_dir)


def test_role_report_order(spark, small_dir):
    rows = A.role_report(spark, small_dir).collect()
    keys = [(not r["can_login"], r["role_name"]) for r in rows]
    assert keys == sorted(keys)
