-- ALTER_INDEX commands started since midnight of 2026-10-01 (one calendar day), once per id.
SELECT DISTINCT id, database_name, command_type, start_time, end_time,
       CAST(epoch_us(end_time) // 1000000 - epoch_us(start_time) // 1000000 AS BIGINT) AS duration_sec
FROM command_log
WHERE command_type = 'ALTER_INDEX' AND start_time >= TIMESTAMP '2026-10-01 00:00:00'
