WITH accounts AS (SELECT sid, bool_and(is_deleted) AS deleted FROM directory_export GROUP BY sid),
live AS (SELECT DISTINCT upper(domain) || '\' || lower(account_name) AS name FROM directory_export WHERE NOT is_deleted),
logins AS (SELECT DISTINCT ON (server_name, name) * FROM server_principals WHERE type IN ('U', 'G'))
SELECT l.server_name, l.name AS login_name, l.sid, l.type, l.is_disabled,
       CASE WHEN v.name IS NOT NULL THEN 'recreated' WHEN a.deleted THEN 'deleted' ELSE 'missing' END AS reason
FROM logins l LEFT JOIN accounts a USING (sid)
LEFT JOIN live v ON v.name = upper(split_part(l.name, '\', 1)) || '\' || lower(split_part(l.name, '\', 2))
WHERE a.deleted IS NULL OR a.deleted
