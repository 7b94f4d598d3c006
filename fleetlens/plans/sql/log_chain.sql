-- Log backups from each request's base (differential, else full) up to and including
-- the first log that starts after the point; a log at the point does not stop the chain.
WITH h AS (SELECT s.* FROM backup_sets s
           WHERE s.media_set_id IN (SELECT media_set_id FROM backup_media)),
req AS (SELECT DISTINCT database_name, TIMESTAMP '2026-09-20 12:00:00' AS recovery_point FROM backup_sets),
f AS (SELECT r.database_name, r.recovery_point, max(h.backup_start_date) AS full_start
      FROM req r JOIN h ON h.database_name = r.database_name AND h.type = 'D'
                       AND h.backup_start_date < r.recovery_point
      GROUP BY ALL),
b AS (SELECT f.*, coalesce((SELECT max(h.backup_start_date) FROM h
                             WHERE h.database_name = f.database_name AND h.type = 'I'
                               AND h.backup_start_date >= f.full_start
                               AND h.backup_start_date < f.recovery_point), f.full_start) AS base
      FROM f),
logs AS (SELECT b.database_name, b.recovery_point, h.backup_set_id, h.backup_start_date,
                (SELECT count(*) FROM h h2
                  WHERE h2.database_name = b.database_name AND h2.type = 'L'
                    AND h2.backup_start_date > b.recovery_point
                    AND (h2.backup_start_date < h.backup_start_date
                         OR (h2.backup_start_date = h.backup_start_date AND h2.backup_set_id < h.backup_set_id))
                ) AS past_before
         FROM b JOIN h ON h.database_name = b.database_name AND h.type = 'L' AND h.backup_start_date >= b.base)
SELECT database_name, recovery_point,
       CAST(row_number() OVER (PARTITION BY database_name ORDER BY backup_start_date, backup_set_id) AS INTEGER)
         AS log_seq,
       backup_set_id, backup_start_date
FROM logs WHERE past_before = 0
