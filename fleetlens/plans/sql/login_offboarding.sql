WITH retired AS (
  SELECT DISTINCT server_name, name AS login_name, '[' || replace(name, ']', ']]') || ']' AS l FROM server_principals
  WHERE name <> 'sa' AND (is_disabled OR (type IN ('U', 'G') AND sid NOT IN (SELECT sid FROM directory_export WHERE NOT is_deleted)))),
member AS (SELECT DISTINCT r.*, database_name, role_name FROM retired r JOIN role_members m ON m.server_name = r.server_name AND member_name = login_name),
held AS (SELECT DISTINCT r.*, database_name, schema_name, table_name, privilege
         FROM retired r JOIN table_grants g ON g.server_name = r.server_name AND grantee = login_name),
steps AS (
  SELECT DISTINCT r.server_name, login_name, 1 AS o, 'JOBS' AS step_type, NULL AS database_name, '' AS a, '' AS b, '' AS c,
         'EXEC msdb.dbo.sp_manage_jobs_by_login @action = N''REASSIGN'', @current_owner_login_name = N''' || replace(login_name, '''', '''''')
         || ''', @new_owner_login_name = N''sa'';' AS statement
  FROM retired r JOIN jobs j ON j.server_name = r.server_name AND owner_login = login_name
  UNION ALL SELECT server_name, login_name, 2, 'MEMBER', database_name, role_name, '', '',
         'ALTER ROLE [' || replace(role_name, ']', ']]') || '] DROP MEMBER ' || l || ';' FROM member
  UNION ALL SELECT server_name, login_name, 3, 'REVOKE', database_name, schema_name, table_name, privilege,
         'REVOKE ' || privilege || ' ON [' || replace(schema_name, ']', ']]') || '].[' || replace(table_name, ']', ']]') || '] FROM ' || l || ' CASCADE;' FROM held
  UNION ALL SELECT server_name, login_name, 4, 'USER', database_name, '', '', '', 'DROP USER ' || l || ';'
  FROM (SELECT server_name, login_name, l, database_name FROM member UNION SELECT server_name, login_name, l, database_name FROM held)
  UNION ALL SELECT server_name, login_name, 5, 'LOGIN', NULL, '', '', '', 'DROP LOGIN ' || l || ';' FROM retired)
SELECT server_name, login_name, row_number() OVER (PARTITION BY server_name, login_name ORDER BY o, database_name, a, b, c)::INT AS step_no,
       step_type, database_name, statement
FROM steps
