"""Reports on grants agree with reference SQL, and with hand-checked periods."""

import pytest

from ledgerlake.plans import access as A
from ledgerlake.plans import grant_reports as G
from ledgerlake.plans import grant_reports_sql as S
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("job,sql", [
    (G.privilege_history, S.PRIVILEGE_HISTORY_SQL),
    (G.access_remediation_plan, S.ACCESS_REMEDIATION_PLAN_SQL),
    (G.grant_usage_report, S.GRANT_USAGE_REPORT_SQL),
], ids=["privilege_history", "access_remediation_plan", "grant_usage_report"])
def test_matches_reference_sql(spark, medium_dir, job, sql):
    assert_matches_sql(job(spark, medium_dir), sql, medium_dir)


def test_table_revoke_ends_column_periods(spark):
    # Made-up events on one table.
    schema = "seq bigint, action string, grantor string, grantee string, object_id bigint, column_name string, privilege_type string"
    log = spark.createDataFrame([
        (1, "GRANT", "dba", "ann", 7, "name", "SELECT"), (2, "GRANT", "dba", "ann", 7, "name", "SELECT"),
        (3, "REVOKE", "dba", "ann", 7, None, "SELECT"), (4, "REVOKE", "dba", "ann", 7, "name", "SELECT"),
        (5, "GRANT", "dba", "ann", 7, "name", "SELECT"), (6, "REVOKE", "dba", "ann", 7, None, "SELECT"),
        (8, "GRANT", "dba", "ann", 7, "name", "SELECT"), (9, "REVOKE", "dba", "ann", 7, None, "INSERT")], schema)
    defaults = spark.createDataFrame([(6, "GRANT", "dba", "ann", 7, None, "SELECT")], schema)
    rows = {(r["column_name"], r["from_seq"], r["to_seq"]) for r in G.periods_in_force(log, defaults).collect()}
    assert rows == {("name", 1, 3), ("name", 5, 6), ("name", 8, None), (None, 6, 6)}


def test_periods_of_schema_wide_grants_begin_after_creation(spark):
    # Made-up log: two grants in one period, a revoke and a new grant; tables created before, between and after them.
    log = spark.createDataFrame([
        (10, "GRANT", "dba", "ann", 1, "TABLES", None, "SELECT"), (20, "GRANT", "dba", "ann", 1, "TABLES", None, "SELECT"),
        (22, "GRANT", "dba", "ann", 1, "TABLES", "name", "SELECT"), (30, "REVOKE", "dba", "ann", 1, "TABLES", None, "SELECT"),
        (40, "GRANT", "dba", "ann", 1, "TABLES", None, "SELECT"), (25, "REVOKE", "dba", "ann", 5, None, None, "SELECT")],
        "seq bigint, action string, grantor string, grantee string, object_id bigint, all_of_kind string, column_name string, "
        "privilege_type string")
    objects = spark.createDataFrame([(1, "schema", 0, 1)] + [(i, "table", 1, at) for i, at in ((2, 5), (3, 15), (4, 35), (5, 6))],
                                    "object_id bigint, kind string, parent_id bigint, created_seq bigint")
    none = A.expand_log(log, objects).limit(0)
    rows = sorted(map(str, G.grant_periods(log, none, objects).collect()))
    assert rows == sorted(map(str, G.periods_in_force(A.expand_log(log, objects), none).collect()))
    found = {(r["object_id"], r["from_seq"], r["to_seq"]) for r in G.grant_periods(log, none, objects).where("column_name IS NULL").collect()}
    assert found == {(2, 10, 30), (2, 40, None), (3, 20, 30), (3, 40, None), (4, 40, None), (5, 10, 25), (5, 40, None)}
