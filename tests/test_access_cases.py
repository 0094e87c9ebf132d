"""Access-review scenarios on a small made-up catalog."""

import pytest

from ledgerlake.plans import access as A

ROLES = "role_id bigint, role_name string, can_login boolean, is_superuser boolean, inherits boolean, " \
        "can_create_role boolean, can_create_db boolean"
OBJECTS = "object_id bigint, kind string, parent_id bigint, name string, owner_id bigint, created_seq bigint"
LOG = "seq bigint, action string, grantor string, grantee string, object_id bigint, all_of_kind string, " \
      "column_name string, privilege_type string"
RULES = "seq bigint, action string, creator_id bigint, schema_id bigint, grantee string, privilege_type string"
REQUESTS = "request_id bigint, role_name string, object_id bigint, column_name string, privilege_type string"

# Made-up catalog: one database, schemas hr and sales, tables, a sequence and a function.
ROLE_ROWS = [
    (1, "admin", True, True, True, True, True),
    (2, "owner_hr", True, False, True, False, False),
    (3, "reader", True, False, True, False, False),
    (4, "writer", True, False, True, False, False),
    (5, "col_reader", True, False, True, False, False),
    (6, "no_usage", True, False, True, False, False),
    (7, "payroll", False, False, True, False, False),
    (8, "clerk", True, False, True, False, False),
    (9, "outsider", True, False, True, False, False),
    (10, "loner", True, False, False, False, False),
]
OBJECT_ROWS = [
    (100, "database", None, "labdb", 1, 1),
    (110, "schema", 100, "hr", 2, 2),
    (120, "schema", 100, "sales", 1, 3),
    (500, "table", 110, "employees", 2, 4),
    (501, "table", 120, "orders", 1, 5),
    (502, "sequence", 110, "employees_id_seq", 2, 6),
    (503, "function", 110, "get_salary", 2, 7),
    (504, "table", 110, "bank", 2, 20),
    (505, "table", 110, "later_default", 2, 40),
    (506, "table", 110, "other_owner", 1, 41),
]
LOG_ROWS = [
    (8, "GRANT", "admin", "reader", 110, None, None, "USAGE"),
    (9, "GRANT", "admin", "reader", 500, None, None, "SELECT"),
    (10, "GRANT", "admin", "writer", 110, None, None, "USAGE"),
    (11, "GRANT", "admin", "writer", 500, None, None, "SELECT"),
    (12, "GRANT", "admin", "writer", 500, None, None, "INSERT"),
    (13, "GRANT", "admin", "writer", 500, None, None, "UPDATE"),
    (14, "GRANT", "admin", "col_reader", 110, None, None, "USAGE"),
    (15, "GRANT", "admin", "col_reader", 500, None, "name", "SELECT"),
    (16, "GRANT", "admin", "col_reader", 500, None, "dept", "SELECT"),
    (17, "GRANT", "admin", "no_usage", 501, None, None, "SELECT"),
    (18, "GRANT", "admin", "reader", 110, "TABLES", None, "SELECT"),
    (21, "REVOKE", "admin", "reader", 100, None, None, "CONNECT"),
    (22, "REVOKE", "admin", "PUBLIC", 503, None, None, "EXECUTE"),
    (23, "GRANT", "admin", "payroll", 503, None, None, "EXECUTE"),
    (24, "GRANT", "admin", "clerk", 110, None, None, "USAGE"),
    (25, "GRANT", "admin", "writer", 500, None, "status", "UPDATE"),
    (26, "REVOKE", "admin", "writer", 500, None, None, "UPDATE"),
    (27, "GRANT", "admin", "outsider", 110, None, None, "USAGE"),
    (28, "GRANT", "admin", "loner", 110, None, None, "USAGE"),
]
RULE_ROWS = [
    (30, "GRANT", 2, 110, "outsider", "SELECT"),
    (32, "GRANT", 2, 120, "loner", "SELECT"),
]
EDGE_ROWS = [(8, 7), (7, 8), (10, 7)]
REQUEST_ROWS = [
    (1, "reader", 500, None, "SELECT"),      # table grant
    (2, "reader", 500, None, "INSERT"),      # not granted
    (3, "writer", 500, None, "UPDATE"),      # revoked later
    (4, "writer", 500, None, "DELETE"),      # never granted
    (5, "col_reader", 500, "name", "SELECT"),
    (6, "col_reader", 500, "salary", "SELECT"),
    (7, "no_usage", 501, None, "SELECT"),    # no USAGE on sales
    (8, "reader", 504, None, "SELECT"),      # created after the schema-wide grant
    (9, "outsider", 505, None, "SELECT"),    # default rule of the table's creator
    (10, "loner", 506, None, "SELECT"),      # rule of a role that did not create the table
    (11, "clerk", 503, None, "EXECUTE"),     # through group payroll
    (12, "clerk", 500, None, "SELECT"),      # group gives no table right
    (13, "nobody", 500, None, "SELECT"),
    (14, "reader", 999, None, "SELECT"),
    (15, "admin", 501, "amount", "DELETE"),  # superuser
    (16, "owner_hr", 500, None, "TRUNCATE"),  # owner
    (17, "writer", 500, "status", "UPDATE"),  # column right removed by the table-level revoke
    (18, "loner", 503, None, "EXECUTE"),     # member of payroll but does not inherit
    (19, "reader", 100, None, "CONNECT"),    # revoked from the role, still held through PUBLIC
]
EXPECTED = {1: None, 2: "privilege", 3: "privilege", 4: "privilege", 5: None, 6: "privilege", 7: "usage",
            8: "privilege", 9: None, 10: "privilege", 11: None, 12: "privilege", 13: "role", 14: "object",
            15: None, 16: None, 17: "privilege", 18: "privilege", 19: None}


@pytest.fixture(scope="module")
def catalog(spark):
    c = A.Catalog.__new__(A.Catalog)
    c.spark = spark
    c.roles = spark.createDataFrame(ROLE_ROWS, ROLES)
    c.edges = spark.createDataFrame(EDGE_ROWS, "member_id bigint, group_id bigint")
    c.objects = spark.createDataFrame(OBJECT_ROWS, OBJECTS)
    c.log = spark.createDataFrame(LOG_ROWS, LOG)
    c.rules = spark.createDataFrame(RULE_ROWS, RULES)
    c.requests = lambda: spark.createDataFrame(REQUEST_ROWS, REQUESTS)
    return c


def test_review_outcomes(catalog):
    got = {r["request_id"]: r["denied_at"] for r in catalog.review().collect()}
    assert got == EXPECTED


def test_schema_wide_grant_covers_only_existing_tables(catalog):
    grants = {(r["grantee"], r["object_id"], r["privilege_type"]) for r in catalog.current_grants().collect()}
    assert ("reader", 500, "SELECT") in grants and ("reader", 504, "SELECT") not in grants


def test_schema_wide_revoke_removes_direct_grants(spark, catalog):
    log = catalog.log.unionByName(spark.createDataFrame(
        [(31, "REVOKE", "admin", "reader", 110, "TABLES", None, "SELECT")], LOG))
    grants = {(r["grantee"], r["object_id"], r["privilege_type"])
              for r in A.compact(A.expand_log(log, catalog.objects).select(*A.EVENT)).collect()}
    assert ("reader", 500, "SELECT") not in grants and ("reader", 110, "USAGE") in grants


def test_default_rules_need_the_creator(catalog):
    rows = {(r["object_id"], r["grantee"], r["privilege_type"], r["granted_seq"])
            for r in A.default_rule_grants(catalog.rules, catalog.objects).collect()}
    assert rows == {(505, "outsider", "SELECT", 40)}


def test_closure_with_a_cycle(catalog):
    rows = {(r["member_id"], r["group_id"]): (r["depth"], r["inherited"]) for r in catalog.closure().collect()}
    assert rows == {(8, 7): (1, True), (7, 8): (1, True), (10, 7): (1, False), (10, 8): (2, False)}


def test_acl_items(catalog):
    items = {r["acl_item"] for r in A.acl_items(catalog.current_grants()).where("object_id = 500").collect()}
    assert "writer=ar/admin" in items and "reader=r/admin" in items


def test_reviews_look_up_only_what_is_asked(spark, catalog):
    # Made-up catalog: one request, and schema-wide grants to 200 names on a schema with 200 tables.
    c = A.Catalog.__new__(A.Catalog)
    c.spark, c.roles, c.edges, c.rules = spark, catalog.roles, catalog.edges, catalog.rules
    c.objects = catalog.objects.unionByName(spark.createDataFrame(
        [(1000 + i, "table", 110, f"t{i}", 1, 3) for i in range(200)], OBJECTS))
    c.log = catalog.log.unionByName(spark.createDataFrame(
        [(100 + i, "GRANT", "admin", f"name{i}" if i else "reader", 110, "TABLES", None, "ALL") for i in range(200)], LOG))
    asked = c.check(spark.createDataFrame([(1, "reader", 1007, None, "SELECT")], REQUESTS))
    assert asked.select("denied_at").collect()[0][0] is None
    located = A.locate(spark.createDataFrame([(1, "reader", 1007, None, "SELECT")], REQUESTS), c.roles, c.objects)
    held = A.held_rights(located, c.effective_grants(), c.grantees(), c.objects)
    assert {(r["role_id"], r["object_id"], r["privilege_type"]) for r in held.collect()} == {
        (3, 100, "CONNECT"), (3, 110, "USAGE"), (3, 1007, "SELECT")}


def test_listed_grants_follow_the_whole_log(spark, catalog):
    # Made-up entries: schema-wide ones, overridden for one table, for one column and for later tables.
    log = spark.createDataFrame([
        (50, "GRANT", "admin", "reader", 110, "TABLES", "name", "SELECT"),
        (51, "REVOKE", "admin", "reader", 500, None, None, "SELECT"),
        (52, "GRANT", "owner_hr", "writer", 110, "TABLES", None, "ALL"),
        (53, "REVOKE", "admin", "writer", 110, "TABLES", None, "DELETE"),
        (54, "REVOKE", "admin", "writer", 504, None, None, "INSERT"),
        (55, "GRANT", "admin", "clerk", 110, "TABLES", "name", "UPDATE"),
        (56, "REVOKE", "admin", "clerk", 110, "TABLES", None, "UPDATE"),
        (57, "GRANT", "admin", "clerk", 505, None, "name", "UPDATE")], LOG)
    objects = catalog.objects.unionByName(spark.createDataFrame([(507, "table", 110, "newest", 2, 60)], OBJECTS))
    log = catalog.log.unionByName(log)
    listed = A.Grants(log, objects).all()
    assert sorted(map(str, listed.collect())) == sorted(map(str, A.compact(A.expand_log(log, objects)).collect()))
    assert listed.where("object_id = 507").isEmpty() and listed.where("object_id = 505").count() > 6


def test_default_rules_are_looked_up_for_the_rights_asked(spark, catalog):
    # Made-up rules: the schema's owner lets 50 names read every table that it makes, and takes one right back.
    rules = catalog.rules.unionByName(spark.createDataFrame(
        [(100 + i, "GRANT", 2, 110, f"name{i}", "ALL") for i in range(50)] + [(190, "REVOKE", 2, 110, "name3", "INSERT")], RULES))
    objects = catalog.objects.unionByName(spark.createDataFrame(
        [(1000 + i, "table", 110, f"t{i}", 2, 200 + i) for i in range(50)], OBJECTS))
    rights = spark.createDataFrame([("name3", 1007, "SELECT"), ("name3", 1007, "INSERT"), ("name4", 1008, "INSERT"),
                                    ("name4", 500, "INSERT")], "grantee string, object_id bigint, privilege_type string")
    found = A.default_rule_grants(rules, objects, rights)
    assert {tuple(r) for r in found.collect()} == {(1007, "name3", "SELECT", 207), (1008, "name4", "INSERT", 208)}
    grants = A.effective_grants(catalog.log, rules, objects, catalog.roles)
    listed = grants.all().join(rights, A.RIGHT, "left_semi").select(*A.TUPLE, "grantor")
    assert {tuple(r) for r in grants.on(rights).collect()} == {tuple(r) for r in listed.collect()} == {
        ("name3", 1007, None, "SELECT", "owner_hr"), ("name4", 1008, None, "INSERT", "owner_hr")}
