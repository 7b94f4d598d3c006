-- Whether each tested column set is unique and never NULL in its table.
WITH t AS (
  SELECT 'command_log' AS table_name, 'id' AS columns, count(*) AS rows,
         count(*) FILTER (WHERE id IS NULL) AS null_rows,
         (SELECT count(*) FROM (SELECT DISTINCT id FROM command_log WHERE id IS NOT NULL)) AS distinct_keys
  FROM command_log
  UNION ALL
  SELECT 'command_log', 'id,start_time', count(*), count(*) FILTER (WHERE id IS NULL OR start_time IS NULL),
         (SELECT count(*) FROM (SELECT DISTINCT id, start_time FROM command_log
                                WHERE id IS NOT NULL AND start_time IS NOT NULL))
  FROM command_log
  UNION ALL
  SELECT 'backup_media', 'media_set_id', count(*), count(*) FILTER (WHERE media_set_id IS NULL),
         (SELECT count(*) FROM (SELECT DISTINCT media_set_id FROM backup_media WHERE media_set_id IS NOT NULL))
  FROM backup_media
  UNION ALL
  SELECT 'backup_media', 'media_set_id,family_sequence_number', count(*),
         count(*) FILTER (WHERE media_set_id IS NULL OR family_sequence_number IS NULL),
         (SELECT count(*) FROM (SELECT DISTINCT media_set_id, family_sequence_number FROM backup_media
                                WHERE media_set_id IS NOT NULL AND family_sequence_number IS NOT NULL))
  FROM backup_media
  UNION ALL
  SELECT 'session_snapshots', 'server_name,collection_time,session_id', count(*),
         count(*) FILTER (WHERE server_name IS NULL OR collection_time IS NULL OR session_id IS NULL),
         (SELECT count(*) FROM (SELECT DISTINCT server_name, collection_time, session_id FROM session_snapshots
                                WHERE server_name IS NOT NULL AND collection_time IS NOT NULL
                                  AND session_id IS NOT NULL))
  FROM session_snapshots
)
SELECT *, null_rows = 0 AND distinct_keys = rows AS is_key FROM t
