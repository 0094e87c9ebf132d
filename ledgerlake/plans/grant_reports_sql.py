"""Reference SQL (DuckDB dialect) for the reports on grants, used to test them.

Written from the rules: the state of each privilege is looked up after every event that touches it, and
requests are matched to grants one by one.
"""

from ledgerlake.plans.access_sql import DEFAULT_GRANTS_CTE, EXPANDED_CTE, REVIEW_CTE, _compacted, _kind_list

_EVENTS = """
granted_events AS (
  SELECT seq, 1 AS late, action, grantor, grantee, object_id, column_name, privilege_type FROM expanded
  UNION ALL
  SELECT granted_seq, 0, 'GRANT', NULL, grantee, object_id, NULL, privilege_type FROM dg
)"""

PRIVILEGE_HISTORY_SQL = "WITH " + EXPANDED_CTE + "," + DEFAULT_GRANTS_CTE + "," + _EVENTS + """,
tuples AS (SELECT DISTINCT grantee, object_id, column_name, privilege_type FROM granted_events),
touched AS (
  SELECT k.*, e.seq, e.late, e.action = 'GRANT' AS held
  FROM tuples k JOIN granted_events e ON e.grantee = k.grantee AND e.object_id = k.object_id
    AND e.privilege_type = k.privilege_type
    AND (e.column_name IS NOT DISTINCT FROM k.column_name OR (e.column_name IS NULL AND e.action = 'REVOKE'))
),
changes AS (
  SELECT *, lag(held, 1, false) OVER (PARTITION BY grantee, object_id, column_name, privilege_type ORDER BY seq, late) AS was
  FROM touched
),
turns AS (
  SELECT *, lead(seq) OVER (PARTITION BY grantee, object_id, column_name, privilege_type ORDER BY seq, late) AS next
  FROM changes WHERE held <> was
)
SELECT grantee, object_id, column_name, privilege_type, seq AS from_seq, next AS to_seq FROM turns WHERE held"""

_LINKS = REVIEW_CTE + f""",
links AS (
  SELECT q.*, v.denied_at,
    EXISTS (SELECT 1 FROM eff e WHERE e.role_id = q.role_id AND e.object_id = q.db_id AND e.column_name IS NULL
            AND e.privilege_type = 'CONNECT') AS has_connect,
    q.schema_id IS NULL OR EXISTS (SELECT 1 FROM eff e WHERE e.role_id = q.role_id AND e.object_id = q.schema_id
            AND e.column_name IS NULL AND e.privilege_type = 'USAGE') AS has_usage,
    q.owner_id = q.role_id OR EXISTS (SELECT 1 FROM eff e WHERE e.role_id = q.role_id AND e.object_id = q.object_id
            AND e.privilege_type = q.privilege_type AND (e.column_name IS NULL OR e.column_name = q.column_name)) AS has_right
  FROM req q JOIN review v USING (request_id)
)"""

ACCESS_REMEDIATION_PLAN_SQL = "WITH " + _LINKS + f""",
helpless AS (
  SELECT * FROM links WHERE denied_at IN ('connect', 'usage', 'privilege')
    AND list_contains({_kind_list('kind')}, privilege_type) AND db_id IN (SELECT object_id FROM db_objects)
),
needs AS (
  SELECT request_id, role_name, db_id AS object_id, NULL::VARCHAR AS column_name, 'CONNECT' AS privilege_type
  FROM helpless WHERE NOT has_connect
  UNION
  SELECT request_id, role_name, schema_id, NULL, 'USAGE' FROM helpless WHERE NOT has_usage
  UNION
  SELECT request_id, role_name, object_id, CASE WHEN kind IN ('table', 'view')
    AND privilege_type IN ('SELECT', 'INSERT', 'UPDATE', 'REFERENCES') THEN column_name END, privilege_type
  FROM helpless WHERE NOT has_right
)
SELECT role_name, object_id, column_name, privilege_type, count(*) AS requests,
       count(*) FILTER (WHERE request_id IN (SELECT request_id FROM needs GROUP BY 1 HAVING count(*) = 1)) AS sufficient
FROM needs GROUP BY ALL"""

GRANT_USAGE_REPORT_SQL = "WITH " + _LINKS + "," + _EVENTS + "," + _compacted("granted_events", "named") + """,
needs AS (
  SELECT request_id, role_id, role_name, db_id AS object_id, NULL::VARCHAR AS column_name, 'CONNECT' AS privilege_type
  FROM links WHERE denied_at IS NULL AND NOT is_superuser
  UNION ALL
  SELECT request_id, role_id, role_name, schema_id, NULL, 'USAGE'
  FROM links WHERE denied_at IS NULL AND NOT is_superuser AND schema_id IS NOT NULL
  UNION ALL
  SELECT request_id, role_id, role_name, object_id, column_name, privilege_type
  FROM links WHERE denied_at IS NULL AND NOT is_superuser
),
served AS (
  SELECT DISTINCT g.grantee, g.object_id, g.column_name, g.privilege_type, n.request_id, n.role_name
  FROM needs n JOIN named g ON g.object_id = n.object_id AND g.privilege_type = n.privilege_type
    AND (g.column_name IS NULL OR g.column_name = n.column_name)
  WHERE (g.grantee IN ('PUBLIC', n.role_name) OR EXISTS (SELECT 1 FROM closure c JOIN db_roles r ON r.role_id = c.group_id
           WHERE c.member_id = n.role_id AND c.inherited AND r.role_name = g.grantee))
    AND NOT EXISTS (SELECT 1 FROM db_objects o WHERE o.object_id = n.object_id AND o.owner_id = n.role_id)
)
SELECT g.grantee, g.object_id, g.column_name, g.privilege_type, count(s.request_id) AS requests,
       count(DISTINCT s.role_name) AS roles
FROM named g LEFT JOIN served s ON s.grantee = g.grantee AND s.object_id = g.object_id
  AND s.privilege_type = g.privilege_type AND s.column_name IS NOT DISTINCT FROM g.column_name
GROUP BY ALL"""
