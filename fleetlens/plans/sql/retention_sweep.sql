-- Rows before, deleted and kept per policy table at one cutoff (2026-09-03 00:00).
SELECT 'perf_counters' AS table_name, true AS present, count(*) AS rows_before,
       count(*) FILTER (WHERE collection_date < TIMESTAMP '2026-09-03 00:00:00') AS rows_deleted,
       count(*) FILTER (WHERE NOT (collection_date < TIMESTAMP '2026-09-03 00:00:00') OR collection_date IS NULL) AS rows_kept
FROM perf_counters
UNION ALL
SELECT 'session_snapshots', true, count(*), count(*) FILTER (WHERE collection_time < TIMESTAMP '2026-09-03 00:00:00'),
       count(*) FILTER (WHERE NOT (collection_time < TIMESTAMP '2026-09-03 00:00:00') OR collection_time IS NULL)
FROM session_snapshots
UNION ALL
SELECT 'error_log', true, count(*), count(*) FILTER (WHERE logged_at < TIMESTAMP '2026-09-03 00:00:00'),
       count(*) FILTER (WHERE NOT (logged_at < TIMESTAMP '2026-09-03 00:00:00') OR logged_at IS NULL)
FROM error_log
UNION ALL
SELECT 'command_log', true, count(*), count(*) FILTER (WHERE start_time < TIMESTAMP '2026-09-03 00:00:00'),
       count(*) FILTER (WHERE NOT (start_time < TIMESTAMP '2026-09-03 00:00:00') OR start_time IS NULL)
FROM command_log
UNION ALL
SELECT 'index_usage_history', false, NULL, NULL, NULL
