-- Per database, day and command type over distinct ids.
WITH d AS (SELECT DISTINCT id, database_name, command_type, start_time, end_time, error_number FROM command_log)
SELECT database_name, CAST(start_time AS DATE) AS day, command_type, count(*) AS commands,
       count(*) FILTER (WHERE error_number <> 0) AS failed,
       count(*) FILTER (WHERE end_time IS NULL) AS running,
       CAST(coalesce(sum(epoch_us(end_time) // 1000000 - epoch_us(start_time) // 1000000), 0) AS BIGINT) AS total_sec,
       CAST(max(epoch_us(end_time) // 1000000 - epoch_us(start_time) // 1000000) AS BIGINT) AS max_sec
FROM d GROUP BY ALL
