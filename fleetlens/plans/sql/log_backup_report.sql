-- Log backups of the one-day window, numbered over each database (their label is always '.').
WITH r AS (SELECT DISTINCT * FROM command_log
           WHERE command_type = 'BACKUP_LOG' AND start_time >= TIMESTAMP '2026-10-01 00:00:00')
SELECT id, database_name, start_time, end_time, CAST(epoch_us(end_time) // 1000000 - epoch_us(start_time) // 1000000 AS BIGINT) AS duration_sec, command,
       CAST(row_number() OVER (
         PARTITION BY database_name, coalesce('[' || replace(object_name, ']', ']]') || ']', '') || '.'
                                     || coalesce('[' || replace(statistics_name, ']', ']]') || ']', '')
         ORDER BY start_time, id) AS INTEGER) AS execution
FROM r
