-- For each database with a full backup before the point, the newest differential in [full, point).
WITH h AS (SELECT s.* FROM backup_sets s
           WHERE s.media_set_id IN (SELECT media_set_id FROM backup_media)),
req AS (SELECT DISTINCT database_name, TIMESTAMP '2026-09-20 12:00:00' AS recovery_point FROM backup_sets),
f AS (SELECT r.database_name, r.recovery_point,
             max(h.backup_start_date) AS full_start
      FROM req r JOIN h ON h.database_name = r.database_name AND h.type = 'D'
                       AND h.backup_start_date < r.recovery_point
      GROUP BY ALL),
full_pick AS (SELECT f.*, (SELECT max(h.backup_set_id) FROM h WHERE h.database_name = f.database_name
                            AND h.type = 'D' AND h.backup_start_date = f.full_start) AS full_backup_set_id
              FROM f),
d AS (SELECT fp.database_name, h.backup_set_id, h.backup_start_date,
             row_number() OVER (PARTITION BY fp.database_name
                                ORDER BY h.backup_start_date DESC, h.backup_set_id DESC) AS rn
      FROM full_pick fp JOIN h ON h.database_name = fp.database_name AND h.type = 'I'
                               AND h.backup_start_date >= fp.full_start
                               AND h.backup_start_date < fp.recovery_point)
SELECT fp.database_name, fp.recovery_point, fp.full_backup_set_id,
       d.backup_set_id AS diff_backup_set_id, d.backup_start_date AS diff_start
FROM full_pick fp LEFT JOIN d ON d.database_name = fp.database_name AND d.rn = 1
