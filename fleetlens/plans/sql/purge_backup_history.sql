-- Backup sets finished before 2026-09-15 removed, with media no surviving set uses.
WITH kept AS (SELECT * FROM backup_sets
              WHERE backup_finish_date >= TIMESTAMP '2026-09-15 00:00:00' OR backup_finish_date IS NULL),
km AS (SELECT * FROM backup_media WHERE media_set_id IN (SELECT media_set_id FROM kept))
SELECT 'backup_sets' AS table_name, (SELECT count(*) FROM backup_sets) AS rows_before,
       (SELECT count(*) FROM backup_sets) - (SELECT count(*) FROM kept) AS rows_deleted,
       (SELECT count(*) FROM kept) AS rows_kept
UNION ALL
SELECT 'backup_media', (SELECT count(*) FROM backup_media),
       (SELECT count(*) FROM backup_media) - (SELECT count(*) FROM km), (SELECT count(*) FROM km)
