"""Reference SQL (DuckDB dialect) for the proposals on roles, used to test them."""

from ledgerlake.plans.access_sql import _OWNER_NAMES, CLOSURE_CTE, DEFAULT_GRANTS_CTE, EXPANDED_CTE, _compacted, _kind_list

REDUNDANT_MEMBERSHIPS_SQL = "WITH " + CLOSURE_CTE + """,
faulty AS (SELECT DISTINCT member_id AS role_id FROM chains WHERE member_id = group_id)
SELECT e.member_id, m.role_name AS member_name, e.group_id, g.role_name AS group_name
FROM role_edges e LEFT JOIN db_roles m ON m.role_id = e.member_id LEFT JOIN db_roles g ON g.role_id = e.group_id
WHERE e.member_id NOT IN (FROM faulty) AND e.group_id NOT IN (FROM faulty) AND EXISTS (
  SELECT 1 FROM chains c WHERE c.member_id = e.member_id AND c.group_id = e.group_id AND c.depth >= 2
    AND (c.inh OR NOT coalesce(m.inherits, false)))"""

ROLE_OFFBOARDING_PLAN_SQL = "WITH " + EXPANDED_CTE + "," + DEFAULT_GRANTS_CTE + f""",
explicit AS (
  SELECT seq, action, grantor, grantee, object_id, column_name, privilege_type FROM expanded
  UNION ALL
  SELECT d.granted_seq, 'GRANT', n.role_name, d.grantee, d.object_id, NULL, d.privilege_type
  FROM dg d LEFT JOIN {_OWNER_NAMES} n ON n.object_id = d.object_id
),""" + _compacted("explicit", "force") + f""",
named AS (
  SELECT seq, action, creator_id, schema_id, grantee,
    unnest(CASE WHEN privilege_type = 'ALL' THEN {_kind_list("'table'")} ELSE [privilege_type] END) AS privilege FROM default_rules
), rules AS (
  SELECT creator_id, schema_id, grantee, privilege FROM named GROUP BY ALL HAVING arg_max(action, seq) = 'GRANT'
)
SELECT role_id, role_name, object_id, 'owner' AS tie, 1 AS items FROM db_objects JOIN db_roles ON role_id = owner_id
UNION ALL
SELECT role_id, role_name, object_id, 'grantee', count(*) FROM force JOIN db_roles ON role_name = grantee GROUP BY ALL
UNION ALL
SELECT role_id, role_name, object_id, 'grantor', count(*) FROM force JOIN db_roles ON role_name = grantor GROUP BY ALL
UNION ALL
SELECT role_id, role_name, schema_id, 'default_grantee', count(*) FROM rules JOIN db_roles ON role_name = grantee GROUP BY ALL
UNION ALL
SELECT role_id, role_name, schema_id, 'default_creator', count(*) FROM rules JOIN db_roles ON role_id = creator_id GROUP BY ALL"""
