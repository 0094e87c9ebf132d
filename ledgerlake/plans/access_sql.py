"""Reference SQL (DuckDB dialect) for the access audit, used to test it.

These are written independently of the Spark jobs: the closure enumerates
simple chains with a recursive query, the compaction looks up the latest
relevant event per tuple, and the review uses EXISTS checks.
"""

from ledgerlake.functions.privileges import BUILTIN_PUBLIC, COLUMN_PRIVILEGES, KIND_PRIVILEGES, SCHEMA_WIDE_KINDS


def _list(values) -> str:
    return "[" + ", ".join(f"'{v}'" for v in values) + "]"


def _kind_list(kind: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN {_list(v)}" for k, v in KIND_PRIVILEGES.items())
    return f"(CASE {kind} {whens} ELSE []::VARCHAR[] END)"


def _builtin_list(kind: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN {_list(v)}" for k, v in BUILTIN_PUBLIC.items())
    return f"(CASE {kind} {whens} ELSE []::VARCHAR[] END)"


_WIDE = " OR ".join(
    f"(l.all_of_kind = '{k}' AND o.kind IN ({', '.join(repr(x) for x in kinds)}))"
    for k, kinds in SCHEMA_WIDE_KINDS.items())

_PRIV = (f"unnest(CASE WHEN l.privilege_type = 'ALL' THEN (CASE WHEN l.column_name IS NOT NULL "
         f"THEN {_list(COLUMN_PRIVILEGES)} ELSE {_kind_list('o.kind')} END) ELSE [l.privilege_type] END)")

EXPANDED_CTE = f"""
expanded AS (
  SELECT l.seq, l.action, l.grantor, l.grantee, l.object_id, l.column_name, {_PRIV} AS privilege_type
  FROM grant_log l JOIN db_objects o ON o.object_id = l.object_id WHERE l.all_of_kind IS NULL
  UNION ALL
  SELECT l.seq, l.action, l.grantor, l.grantee, o.object_id, l.column_name, {_PRIV} AS privilege_type
  FROM grant_log l JOIN db_objects o ON o.parent_id = l.object_id AND o.created_seq < l.seq AND ({_WIDE})
  WHERE l.all_of_kind IS NOT NULL
)"""


def _compacted(events: str, name: str) -> str:
    """CTE ``name``: tuples whose latest relevant event (own, or a later table-level revoke) is an own GRANT."""
    return f"""
{name}_keys AS (SELECT DISTINCT grantee, object_id, column_name, privilege_type FROM {events}),
{name}_rel AS (
  SELECT k.grantee, k.object_id, k.column_name, k.privilege_type, e.seq, e.action, e.grantor,
         (e.column_name IS NOT DISTINCT FROM k.column_name) AS own
  FROM {name}_keys k JOIN {events} e ON e.grantee = k.grantee AND e.object_id = k.object_id
    AND e.privilege_type = k.privilege_type
    AND (e.column_name IS NOT DISTINCT FROM k.column_name OR (e.column_name IS NULL AND e.action <> 'GRANT'))
),
{name} AS (
  SELECT grantee, object_id, column_name, privilege_type, arg_max(grantor, seq) AS grantor
  FROM {name}_rel GROUP BY ALL
  HAVING arg_max(action, seq) = 'GRANT' AND arg_max(own, seq)
)"""


CURRENT_GRANTS_SQL = "WITH " + EXPANDED_CTE + "," + _compacted("expanded", "cg") + """
SELECT grantee, object_id, column_name, privilege_type, grantor FROM cg"""

_TABLE_ALL = _list(KIND_PRIVILEGES["table"])

DEFAULT_GRANTS_CTE = f"""
rules_x AS (
  SELECT seq, action, creator_id, schema_id, grantee,
         unnest(CASE WHEN privilege_type = 'ALL' THEN {_TABLE_ALL} ELSE [privilege_type] END) AS privilege_type
  FROM default_rules
),
dg AS (
  SELECT o.object_id, r.grantee, r.privilege_type, any_value(o.created_seq) AS granted_seq
  FROM db_objects o JOIN rules_x r ON r.creator_id = o.owner_id AND r.schema_id = o.parent_id AND r.seq < o.created_seq
  WHERE o.kind IN ('table', 'view')
  GROUP BY ALL HAVING arg_max(r.action, r.seq) = 'GRANT'
)"""

DEFAULT_GRANTS_SQL = "WITH " + DEFAULT_GRANTS_CTE + """
SELECT object_id, grantee, privilege_type, granted_seq FROM dg"""

CLOSURE_CTE = """
RECURSIVE chains(member_id, group_id, depth, inh) AS (
  SELECT e.member_id, e.group_id, 1, coalesce(r.inherits, false)
  FROM role_edges e LEFT JOIN db_roles r ON r.role_id = e.member_id
  UNION
  SELECT c.member_id, e.group_id, c.depth + 1, c.inh AND coalesce(r.inherits, false)
  FROM chains c JOIN role_edges e ON e.member_id = c.group_id LEFT JOIN db_roles r ON r.role_id = e.member_id
  WHERE c.depth < (SELECT count(DISTINCT x) FROM (SELECT member_id AS x FROM role_edges UNION SELECT group_id FROM role_edges))
),
closure AS (
  SELECT member_id, group_id, min(depth)::INTEGER AS depth, bool_or(inh) AS inherited
  FROM chains WHERE member_id <> group_id GROUP BY ALL
)"""

ROLE_MEMBERSHIP_CLOSURE_SQL = "WITH " + CLOSURE_CTE + """
SELECT member_id, group_id, depth, inherited FROM closure"""

_OWNER_NAMES = "(SELECT o.object_id, r.role_name FROM db_objects o LEFT JOIN db_roles r ON r.role_id = o.owner_id)"

IN_FORCE_CTE = EXPANDED_CTE + "," + DEFAULT_GRANTS_CTE + f""",
all_events AS (
  SELECT seq, action, grantor, grantee, object_id, column_name, privilege_type FROM expanded
  UNION ALL
  SELECT d.granted_seq, 'GRANT', n.role_name, d.grantee, d.object_id, NULL, d.privilege_type
  FROM dg d LEFT JOIN {_OWNER_NAMES} n ON n.object_id = d.object_id
  UNION ALL
  SELECT created_seq, 'GRANT', NULL, 'PUBLIC', object_id, NULL, unnest({_builtin_list('kind')}) FROM db_objects
),""" + _compacted("all_events", "gif")

EFFECTIVE_CTE = CLOSURE_CTE + "," + IN_FORCE_CTE + f""",
eff AS (
  SELECT r.role_id, g.object_id, g.column_name, g.privilege_type, 'direct' AS origin
  FROM gif g JOIN db_roles r ON r.role_name = g.grantee
  UNION
  SELECT c.member_id, g.object_id, g.column_name, g.privilege_type, 'group'
  FROM gif g JOIN db_roles gr ON gr.role_name = g.grantee JOIN closure c ON c.group_id = gr.role_id AND c.inherited
  JOIN db_roles m ON m.role_id = c.member_id
  UNION
  SELECT r.role_id, g.object_id, g.column_name, g.privilege_type, 'public'
  FROM gif g CROSS JOIN db_roles r WHERE g.grantee = 'PUBLIC'
  UNION
  SELECT r.role_id, o.object_id, NULL, unnest({_kind_list('o.kind')}), 'owner'
  FROM db_objects o JOIN db_roles r ON r.role_id = o.owner_id
  UNION
  SELECT role_id, NULL, NULL, 'ALL', 'superuser' FROM db_roles WHERE is_superuser
)"""

EFFECTIVE_PRIVILEGES_SQL = "WITH " + EFFECTIVE_CTE + """
SELECT role_id, object_id, column_name, privilege_type, origin FROM eff"""

REVIEW_CTE = EFFECTIVE_CTE + """,
req AS (
  SELECT q.request_id, q.role_name, q.object_id, q.column_name, q.privilege_type, r.role_id, r.is_superuser,
         o.kind, o.owner_id,
         CASE WHEN o.kind = 'database' THEN o.object_id WHEN o.kind = 'schema' THEN o.parent_id ELSE p.parent_id END AS db_id,
         CASE WHEN o.kind NOT IN ('database', 'schema') THEN o.parent_id END AS schema_id
  FROM access_requests q LEFT JOIN db_roles r ON r.role_name = q.role_name
  LEFT JOIN db_objects o ON o.object_id = q.object_id LEFT JOIN db_objects p ON p.object_id = o.parent_id
),
review AS (
  SELECT request_id, CASE
    WHEN role_id IS NULL THEN 'role'
    WHEN kind IS NULL THEN 'object'
    WHEN is_superuser THEN NULL
    WHEN NOT EXISTS (SELECT 1 FROM eff e WHERE e.role_id = req.role_id AND e.object_id = req.db_id
                     AND e.column_name IS NULL AND e.privilege_type = 'CONNECT') THEN 'connect'
    WHEN schema_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM eff e WHERE e.role_id = req.role_id
                     AND e.object_id = req.schema_id AND e.column_name IS NULL AND e.privilege_type = 'USAGE') THEN 'usage'
    WHEN owner_id = role_id THEN NULL
    WHEN EXISTS (SELECT 1 FROM eff e WHERE e.role_id = req.role_id AND e.object_id = req.object_id
                 AND e.privilege_type = req.privilege_type
                 AND (e.column_name IS NULL OR (req.column_name IS NOT NULL AND e.column_name = req.column_name)))
      THEN NULL
    ELSE 'privilege' END AS denied_at
  FROM req
)"""

ACCESS_REVIEW_SQL = "WITH " + REVIEW_CTE + """
SELECT request_id, denied_at IS NULL AS allowed, denied_at FROM review"""

ACCESS_DENIAL_SUMMARY_SQL = "WITH " + REVIEW_CTE + """
SELECT CASE WHEN o.kind = 'schema' THEN o.object_id WHEN o.kind <> 'database' THEN o.parent_id END AS schema_id,
       q.privilege_type, v.denied_at, count(*) AS requests, count(DISTINCT q.role_name) AS roles
FROM review v JOIN access_requests q ON q.request_id = v.request_id LEFT JOIN db_objects o ON o.object_id = q.object_id
GROUP BY ALL"""

# Columns of the lab's employees (500) and orders (501) tables.
LAB_COLUMNS = """(VALUES (500, 'emp_id'), (500, 'name'), (500, 'salary'), (500, 'dept'), (500, 'email'),
  (501, 'order_id'), (501, 'product'), (501, 'amount'), (501, 'status')) AS tc(object_id, column_name)"""

PERMITTED_COLUMNS_SQL = "WITH " + EFFECTIVE_CTE + f"""
SELECT DISTINCT r.role_id, tc.object_id::BIGINT AS object_id, tc.column_name
FROM db_roles r CROSS JOIN {LAB_COLUMNS}
WHERE r.is_superuser
   OR EXISTS (SELECT 1 FROM eff e WHERE e.role_id = r.role_id AND e.object_id = tc.object_id
              AND e.privilege_type = 'SELECT' AND (e.column_name IS NULL OR e.column_name = tc.column_name))"""

TABLE_GRANTS_SQL = "WITH " + EXPANDED_CTE + "," + _compacted("expanded", "cg") + """
SELECT DISTINCT object_id, grantee, privilege_type FROM cg WHERE object_id IN (500, 501) AND column_name IS NULL"""

_LETTERS = "(VALUES " + ", ".join(
    f"('{p}', '{l}', {i})" for i, (p, l) in enumerate(
        [("INSERT", "a"), ("SELECT", "r"), ("UPDATE", "w"), ("DELETE", "d"), ("TRUNCATE", "D"),
         ("REFERENCES", "x"), ("TRIGGER", "t"), ("EXECUTE", "X"), ("USAGE", "U"), ("CREATE", "C"),
         ("CONNECT", "c"), ("TEMPORARY", "T")])) + ") AS lt(privilege_type, letter, pos)"

ACL_REPORT_SQL = "WITH " + EXPANDED_CTE + "," + _compacted("expanded", "cg") + f""",
acl AS (
  SELECT object_id, grantee, grantor, string_agg(letter, '' ORDER BY pos) AS letters
  FROM cg JOIN {_LETTERS} USING (privilege_type) WHERE column_name IS NULL GROUP BY ALL
)
SELECT object_id, grantee, grantor, letters,
       (CASE WHEN grantee = 'PUBLIC' THEN '' ELSE grantee END) || '=' || letters || '/' || grantor AS acl_item
FROM acl"""

PUBLIC_EXPOSURE_REPORT_SQL = "WITH " + IN_FORCE_CTE + f""",
builtin AS (SELECT object_id, unnest({_builtin_list('kind')}) AS privilege_type FROM db_objects)
SELECT g.object_id, o.kind, o.name, CASE WHEN o.kind NOT IN ('database', 'schema') THEN s.name END AS schema_name,
       g.column_name, g.privilege_type,
       (g.column_name IS NULL
        AND EXISTS (SELECT 1 FROM builtin b WHERE b.object_id = g.object_id AND b.privilege_type = g.privilege_type)
        AND NOT EXISTS (SELECT 1 FROM expanded x WHERE x.grantee = 'PUBLIC' AND x.action = 'GRANT'
                        AND x.object_id = g.object_id AND x.privilege_type = g.privilege_type
                        AND x.column_name IS NOT DISTINCT FROM g.column_name)) AS builtin
FROM (SELECT DISTINCT object_id, column_name, privilege_type FROM gif WHERE grantee = 'PUBLIC') g
LEFT JOIN db_objects o ON o.object_id = g.object_id
LEFT JOIN db_objects s ON s.object_id = o.parent_id AND s.kind = 'schema'"""

DANGLING_GRANTS_SQL = "WITH " + EXPANDED_CTE + """,
with_unknown AS (
  SELECT * FROM expanded
  UNION ALL
  SELECT seq, action, grantor, grantee, object_id, column_name, privilege_type FROM grant_log l
  WHERE l.object_id NOT IN (SELECT object_id FROM db_objects)
),""" + _compacted("with_unknown", "dgr") + """
SELECT * FROM (
  SELECT grantee, object_id, column_name, privilege_type,
         grantee <> 'PUBLIC' AND grantee NOT IN (SELECT role_name FROM db_roles) AS missing_role,
         object_id NOT IN (SELECT object_id FROM db_objects) AS missing_object
  FROM dgr) WHERE missing_role OR missing_object"""

ROLE_REPORT_SQL = """
SELECT role_id, role_name, can_login, is_superuser, inherits, can_create_role, can_create_db FROM db_roles"""

SCHEMA_OWNERS_SQL = """
SELECT o.object_id AS schema_id, o.name AS schema_name, r.role_name AS owner_name
FROM db_objects o JOIN db_roles r ON r.role_id = o.owner_id WHERE o.kind = 'schema'"""

ROLE_MEMBERSHIPS_SQL = """
SELECT e.member_id, m.role_name AS member_name, e.group_id, g.role_name AS group_name
FROM role_edges e JOIN db_roles m ON m.role_id = e.member_id JOIN db_roles g ON g.role_id = e.group_id"""
