-- Per request with a full backup: count, bytes and taking time of its full, differential and log chain.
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
                               AND h.backup_start_date < fp.recovery_point),
pick AS (
  SELECT fp.database_name, fp.recovery_point, fp.full_backup_set_id, fp.full_start,
         d.backup_set_id AS diff_backup_set_id, coalesce(d.backup_start_date, fp.full_start) AS base
  FROM full_pick fp LEFT JOIN d ON d.database_name = fp.database_name AND d.rn = 1
),
logs AS (
  SELECT p.database_name, p.recovery_point, h.backup_set_id,
         (SELECT count(*) FROM h h2
           WHERE h2.database_name = p.database_name AND h2.type = 'L'
             AND h2.backup_start_date > p.recovery_point
             AND (h2.backup_start_date < h.backup_start_date
                  OR (h2.backup_start_date = h.backup_start_date AND h2.backup_set_id < h.backup_set_id))
         ) AS past_before
  FROM pick p JOIN h ON h.database_name = p.database_name AND h.type = 'L' AND h.backup_start_date >= p.base
),
members AS (
  SELECT database_name, recovery_point, full_backup_set_id AS backup_set_id FROM pick
  UNION ALL
  SELECT database_name, recovery_point, diff_backup_set_id FROM pick WHERE diff_backup_set_id IS NOT NULL
  UNION ALL
  SELECT database_name, recovery_point, backup_set_id FROM logs WHERE past_before = 0
)
SELECT m.database_name, m.recovery_point, count(*) AS backups, CAST(sum(s.backup_size) AS BIGINT) AS total_bytes,
       sum((epoch_us(s.backup_finish_date) - epoch_us(s.backup_start_date)) / 1e6) AS backup_seconds,
       count(*) FILTER (WHERE s.backup_finish_date IS NULL) AS unfinished_backups
FROM members m JOIN backup_sets s USING (backup_set_id)
GROUP BY m.database_name, m.recovery_point
