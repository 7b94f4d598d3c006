-- First run of the resumable heap rebuild from no stored state, every rebuild succeeding: each heap of the
-- snapshot, 'processed' when its object is among the two top-ranked rows of its database, else 'pending'.
WITH s AS (SELECT database_name, object_id, page_count,
       CASE WHEN record_count > 0 THEN CAST(CAST(((forwarded_record_count * 20000 + record_count) // (2 * record_count)) AS DECIMAL(20,0)) / 100 AS DECIMAL(10,2)) END
         AS forwarded_record_percent
FROM object_stats o
WHERE index_type_desc = 'HEAP' AND object_type_desc = 'USER_TABLE' AND page_count > 0 AND forwarded_record_count > 0
  AND EXISTS (SELECT 1 FROM database_files f WHERE f.database_name = o.database_name)),
r AS (SELECT *, row_number() OVER (PARTITION BY database_name
                                   ORDER BY forwarded_record_percent DESC NULLS LAST, object_id, page_count DESC) AS rn
      FROM s),
done AS (SELECT DISTINCT database_name, object_id FROM r WHERE rn <= 2)
SELECT s.database_name, s.object_id, s.forwarded_record_percent,
       CASE WHEN d.object_id IS NULL THEN 'pending' ELSE 'processed' END AS status
FROM s LEFT JOIN done d ON d.database_name = s.database_name AND d.object_id = s.object_id
