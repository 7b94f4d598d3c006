-- Latest update per statistic that reports both counts; stale when modifications / rows > 0.2.
WITH d AS (SELECT DISTINCT id, database_name, schema_name, object_name, statistics_name, start_time, extended_info
           FROM command_log
           WHERE command_type = 'UPDATE_STATISTICS' AND object_name IS NOT NULL AND statistics_name IS NOT NULL),
x AS (SELECT *,
        TRY_CAST(nullif(regexp_extract(extended_info, '<RowCount>\s*([^<]*?)\s*</RowCount>', 1), '') AS BIGINT) AS r,
        TRY_CAST(nullif(regexp_extract(extended_info, '<ModificationCounter>\s*([^<]*?)\s*</ModificationCounter>', 1), '')
                 AS BIGINT) AS m
      FROM d),
k AS (SELECT *, row_number() OVER (PARTITION BY database_name, schema_name, object_name, statistics_name
                                   ORDER BY start_time DESC, id DESC) AS rn
      FROM x WHERE r IS NOT NULL AND m IS NOT NULL)
SELECT database_name, schema_name, object_name, statistics_name, start_time AS last_update, r AS row_count,
       m AS modifications, CASE WHEN r <> 0 THEN m / r END AS ratio,
       coalesce(CASE WHEN r <> 0 THEN m / r END > 0.2, false) AS stale
FROM k WHERE rn = 1
