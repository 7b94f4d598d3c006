-- Non-copy-only log backups whose first LSN differs from the previous log's last LSN.
WITH l AS (SELECT database_name, backup_set_id, backup_start_date, first_lsn, last_lsn,
                  lag(backup_set_id) OVER w AS prev_backup_set_id, lag(last_lsn) OVER w AS prev_last_lsn
           FROM backup_sets WHERE type = 'L' AND NOT is_copy_only
           WINDOW w AS (PARTITION BY database_name ORDER BY backup_start_date, backup_set_id))
SELECT database_name, backup_set_id, backup_start_date, first_lsn, prev_backup_set_id, prev_last_lsn
FROM l WHERE prev_backup_set_id IS NOT NULL AND first_lsn IS DISTINCT FROM prev_last_lsn
