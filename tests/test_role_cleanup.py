"""Proposals on roles against reference SQL and small made-up catalogs."""

from itertools import combinations

import pytest

from ledgerlake.plans import access, role_cleanup, role_cleanup_sql
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("job", ["redundant_memberships", "role_offboarding_plan"])
def test_matches_reference_sql(spark, medium_dir, job):
    assert_matches_sql(getattr(role_cleanup, job)(spark, medium_dir), getattr(role_cleanup_sql, job.upper() + "_SQL"), medium_dir)


def test_removing_implied_memberships_changes_no_rights(spark):
    """Diamonds, a shortcut past a group that doesn't inherit, and a circle."""
    edges = [(1, 2), (2, 3), (1, 3), (3, 4), (1, 4), (5, 6), (6, 4), (5, 4), (8, 9), (9, 8), (8, 4), (7, 5), (7, 4), (7, 9)]
    roles = spark.createDataFrame([(i, i != 6) for i in range(1, 10)], "role_id long, inherits boolean")

    def closure(rows):
        return access.membership_closure(spark.createDataFrame(rows, "member_id long, group_id long"), roles)

    implied = {tuple(r) for r in role_cleanup.implied_memberships(
        spark.createDataFrame(edges, "member_id long, group_id long"), roles, closure(edges)).collect()}
    assert implied == {(1, 3), (1, 4), (7, 4)}
    reach = [{(r["member_id"], r["group_id"], r["inherited"]) for r in closure(rows).collect()}
             for rows in (edges, [e for e in edges if e not in implied])]
    assert reach[0] == reach[1]


def test_bundles_are_the_largest_common_sets(spark):
    held = {"ann": "abcde", "bob": "abcd", "cat": "abcdx", "dan": "cdx", "eve": "cdxy", "fay": "y"}
    grants = spark.createDataFrame([(who, 1, None, p) for who, own in held.items() for p in own] + [("gone", 1, None, "a")],
                                   "grantee string, object_id long, column_name string, privilege_type string")
    roles = spark.createDataFrame([(who,) for who in held], "role_name string")
    expected = set()
    for n in range(3, len(held) + 1):
        for group in combinations(sorted(held), n):
            common = set.intersection(*(set(held[who]) for who in group))
            if len(common) >= 2 and group == tuple(sorted(who for who in held if common <= set(held[who]))):
                expected.add((group, tuple(f"{p} 1" for p in sorted(common))))
    found = role_cleanup.common_bundles(grants, roles).collect()
    assert {(tuple(r["roles"]), tuple(r["privileges"])) for r in found} == expected
    assert role_cleanup.common_bundles(grants.where("false"), roles).count() == 0
