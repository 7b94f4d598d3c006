-- Rebuild statement per worklist heap; NULL when the schema or table name is unknown.
WITH s AS (SELECT o.*,
       CASE WHEN record_count > 0 THEN CAST(CAST(((forwarded_record_count * 20000 + record_count) // (2 * record_count)) AS DECIMAL(20,0)) / 100 AS DECIMAL(10,2)) END
         AS forwarded_record_percent
     FROM object_stats o
     WHERE index_type_desc = 'HEAP' AND object_type_desc = 'USER_TABLE' AND page_count > 0 AND forwarded_record_count > 0
       AND EXISTS (SELECT 1 FROM database_files f WHERE f.database_name = o.database_name)),
w AS (SELECT *, row_number() OVER (PARTITION BY database_name
                                  ORDER BY forwarded_record_percent DESC NULLS LAST, object_id, page_count DESC) AS rn
      FROM s)
SELECT database_name, CAST(rn AS INTEGER) AS rank, object_id, schema_name, object_name,
       'ALTER TABLE [' || replace(database_name, ']', ']]') || '].[' || replace(schema_name, ']', ']]') || '].['
         || replace(object_name, ']', ']]') || '] REBUILD;' AS statement,
       concat('Heap ', coalesce('[' || replace(schema_name, ']', ']]') || ']', ''), '.',
              coalesce('[' || replace(object_name, ']', ']]') || ']', ''), ' in database [',
              replace(database_name, ']', ']]'), '] has ', CAST(forwarded_record_percent AS VARCHAR),
              '% forwarded records over ', CAST(page_count AS VARCHAR), ' pages') AS reason
FROM w WHERE rn <= 2
