WITH RECURSIVE paths AS (
  SELECT server_name, database_name, member_name, role_name FROM role_members
  UNION
  SELECT p.server_name, p.database_name, p.member_name, m.role_name
  FROM paths p JOIN role_members m ON m.server_name = p.server_name AND m.database_name = p.database_name AND m.member_name = p.role_name
),
held AS (
  SELECT server_name, database_name, schema_name, table_name, grantee AS login_name, privilege, state, CAST(NULL AS VARCHAR) AS role FROM table_grants
  UNION ALL
  SELECT g.server_name, g.database_name, schema_name, table_name, member_name, privilege, state, role_name
  FROM table_grants g JOIN paths p ON p.server_name = g.server_name AND p.database_name = g.database_name AND p.role_name = g.grantee
),
logins AS (SELECT server_name, name AS login_name, any_value(is_disabled) AS is_disabled FROM server_principals GROUP BY ALL)
SELECT server_name, database_name, schema_name, table_name, login_name, privilege,
       CASE WHEN bool_or(state = 'DENY') THEN 'DENY' ELSE max(state) END AS state, bool_or(role IS NULL) AS direct,
       coalesce(list_sort(list_distinct(list(role) FILTER (role IS NOT NULL))), []) AS through, bool_or(is_disabled) AS is_disabled
FROM held JOIN logins USING (server_name, login_name)
GROUP BY server_name, database_name, schema_name, table_name, login_name, privilege
