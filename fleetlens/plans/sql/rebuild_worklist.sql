-- The two heaps per database with the highest forwarded percentage (NULL last; ties: smaller id, more pages).
WITH s AS (SELECT database_name, object_id, page_count, record_count, forwarded_record_count,
       CASE WHEN record_count > 0 THEN CAST(CAST(((forwarded_record_count * 20000 + record_count) // (2 * record_count)) AS DECIMAL(20,0)) / 100 AS DECIMAL(10,2)) END
         AS forwarded_record_percent
FROM object_stats o
WHERE index_type_desc = 'HEAP' AND object_type_desc = 'USER_TABLE' AND page_count > 0 AND forwarded_record_count > 0
  AND EXISTS (SELECT 1 FROM database_files f WHERE f.database_name = o.database_name))
SELECT database_name, CAST(rn AS INTEGER) AS rank, object_id, forwarded_record_percent, page_count FROM (
  SELECT *, row_number() OVER (PARTITION BY database_name
                               ORDER BY forwarded_record_percent DESC NULLS LAST, object_id, page_count DESC) AS rn
  FROM s) WHERE rn <= 2
