-- Newest full backup (with media) started strictly before 2026-09-20 12:00, per database.
WITH h AS (SELECT s.* FROM backup_sets s
           WHERE s.media_set_id IN (SELECT media_set_id FROM backup_media)),
req AS (SELECT DISTINCT database_name, TIMESTAMP '2026-09-20 12:00:00' AS recovery_point FROM backup_sets),
f AS (SELECT r.database_name, h.backup_set_id, h.backup_start_date,
             row_number() OVER (PARTITION BY r.database_name
                                ORDER BY h.backup_start_date DESC, h.backup_set_id DESC) AS rn
      FROM req r JOIN h ON h.database_name = r.database_name AND h.type = 'D'
                       AND h.backup_start_date < r.recovery_point)
SELECT r.database_name, r.recovery_point, f.backup_set_id AS full_backup_set_id, f.backup_start_date AS full_start
FROM req r LEFT JOIN f ON f.database_name = r.database_name AND f.rn = 1
