-- Statistics updates of the one-day window with label, XML values, inspection query and execution number.
WITH r AS (SELECT DISTINCT * FROM command_log
           WHERE command_type = 'UPDATE_STATISTICS' AND start_time >= TIMESTAMP '2026-10-01 00:00:00'),
l AS (SELECT *, coalesce('[' || replace(object_name, ']', ']]') || ']', '') || '.'
                || coalesce('[' || replace(statistics_name, ']', ']]') || ']', '') AS statistic_label FROM r)
SELECT id, database_name, start_time, end_time, CAST(epoch_us(end_time) // 1000000 - epoch_us(start_time) // 1000000 AS BIGINT) AS duration_sec, statistic_label,
       TRY_CAST(nullif(regexp_extract(extended_info, '<RowCount>\s*([^<]*?)\s*</RowCount>', 1), '') AS BIGINT) AS row_count,
       TRY_CAST(nullif(regexp_extract(extended_info, '<ModificationCounter>\s*([^<]*?)\s*</ModificationCounter>', 1), '')
                AS BIGINT) AS modifications,
       CAST(row_number() OVER (PARTITION BY database_name, statistic_label ORDER BY start_time, id) AS INTEGER)
         AS execution,
       'USE [' || replace(database_name, ']', ']]') || ']; DBCC SHOW_STATISTICS (N'''
         || replace(coalesce('[' || replace(schema_name, ']', ']]') || '].', '') || '[' || replace(object_name, ']', ']]') || ']', '''', '''''')
         || ''', N''' || replace(statistics_name, '''', '''''') || ''') WITH STAT_HEADER;' AS stat_info
FROM l
