-- User-table heaps of databases that have files; repeated rows kept.
SELECT database_name, object_id, schema_name, object_name, page_count, record_count, forwarded_record_count
FROM object_stats o
WHERE index_type_desc = 'HEAP' AND object_type_desc = 'USER_TABLE'
  AND EXISTS (SELECT 1 FROM database_files f WHERE f.database_name = o.database_name)
