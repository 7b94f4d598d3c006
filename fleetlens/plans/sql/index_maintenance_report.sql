-- Index maintenance of the one-day window with label, type, XML values and execution number.
WITH r AS (SELECT DISTINCT * FROM command_log
           WHERE command_type = 'ALTER_INDEX' AND start_time >= TIMESTAMP '2026-10-01 00:00:00'),
l AS (SELECT *, coalesce('[' || replace(object_name, ']', ']]') || ']', '') || '.'
                || coalesce('[' || replace(index_name, ']', ']]') || ']', '') AS index_label FROM r)
SELECT id, database_name, start_time, end_time, CAST(epoch_us(end_time) // 1000000 - epoch_us(start_time) // 1000000 AS BIGINT) AS duration_sec, index_label,
       CASE index_type WHEN 1 THEN 'Clustered' WHEN 2 THEN 'Nonclustered' ELSE 'Unknown' END AS index_type_desc,
       TRY_CAST(nullif(regexp_extract(extended_info, '<PageCount>\s*([^<]*?)\s*</PageCount>', 1), '') AS BIGINT) AS pages,
       TRY_CAST(nullif(regexp_extract(extended_info, '<Fragmentation>\s*([^<]*?)\s*</Fragmentation>', 1), '') AS DOUBLE)
         AS fragmentation,
       CAST(row_number() OVER (PARTITION BY database_name, index_label ORDER BY start_time, id) AS INTEGER) AS execution,
       command
FROM l
