-- Per login and day: distinct sessions, hosts, programs and databases, and CPU used.
SELECT login_name, CAST(collection_time AS DATE) AS day,
       count(DISTINCT (server_name, session_id)) AS sessions, count(DISTINCT host_name) AS hosts,
       count(DISTINCT program_name) AS programs, count(DISTINCT database_name) AS databases,
       CAST(sum(cpu_ms) AS BIGINT) AS cpu_ms
FROM session_snapshots GROUP BY ALL
