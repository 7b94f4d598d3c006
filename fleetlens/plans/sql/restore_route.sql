WITH RECURSIVE usable AS (
  SELECT b.*, backup_start_date > TIMESTAMP '2026-09-20 12:00:00' AS after_point,
         backup_start_date < TIMESTAMP '2026-09-20 12:00:00' AND backup_finish_date <= TIMESTAMP '2026-09-20 12:00:00' AS whole
  FROM backup_sets b
  WHERE backup_finish_date IS NOT NULL AND media_set_id IN (SELECT media_set_id FROM backup_media)
), routes AS (
  -- Ids stand in reverse order: the last step comes first.
  SELECT database_name, first_lsn, last_lsn, [backup_set_id] AS ids, ['FULL'] AS types, [backup_size] AS sizes,
         backup_size::HUGEINT AS total, false AS done
  FROM usable WHERE type = 'D' AND whole
  UNION ALL
  SELECT r.database_name, b.first_lsn, b.last_lsn, [b.backup_set_id] || r.ids, [CASE b.type WHEN 'I' THEN 'DIFF' ELSE 'LOG' END] || r.types,
         [b.backup_size] || r.sizes, r.total + b.backup_size, b.type = 'L' AND b.after_point
  FROM routes r JOIN usable b ON b.database_name = r.database_name AND b.last_lsn > r.last_lsn AND NOT r.done
   AND (b.type = 'L' AND b.first_lsn <= r.last_lsn
        OR b.type = 'I' AND b.whole AND r.types = ['FULL'] AND b.database_backup_lsn = r.first_lsn)
), best AS (
  SELECT * FROM routes WHERE done
  QUALIFY row_number() OVER (PARTITION BY database_name ORDER BY total, len(ids), ids) = 1
)
SELECT database_name, (len(ids) - i + 1)::INT AS step_no, types[i] AS step_type, ids[i] AS backup_set_id, sizes[i] AS backup_size, total::BIGINT AS total_size
FROM best, LATERAL (SELECT unnest(generate_series(1, len(ids))) AS i)
UNION ALL
SELECT DISTINCT database_name, 1, 'NONE', NULL::BIGINT, NULL::BIGINT, NULL::BIGINT FROM backup_sets WHERE database_name NOT IN (SELECT database_name FROM best)
