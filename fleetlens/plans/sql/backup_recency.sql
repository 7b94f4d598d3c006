-- Latest finished full, differential and log per database by 2026-10-01 and hours since each.
WITH g AS (
  SELECT database_name,
         max(backup_finish_date) FILTER (WHERE type = 'D' AND backup_finish_date <= TIMESTAMP '2026-10-01 00:00:00') AS last_full,
         max(backup_finish_date) FILTER (WHERE type = 'I' AND backup_finish_date <= TIMESTAMP '2026-10-01 00:00:00') AS last_diff,
         max(backup_finish_date) FILTER (WHERE type = 'L' AND backup_finish_date <= TIMESTAMP '2026-10-01 00:00:00') AS last_log
  FROM backup_sets GROUP BY database_name)
SELECT database_name, last_full, last_diff, last_log,
       (epoch_us(TIMESTAMP '2026-10-01 00:00:00') - epoch_us(last_full)) / 3.6e9 AS hours_since_full,
       (epoch_us(TIMESTAMP '2026-10-01 00:00:00') - epoch_us(last_diff)) / 3.6e9 AS hours_since_diff,
       (epoch_us(TIMESTAMP '2026-10-01 00:00:00') - epoch_us(last_log)) / 3.6e9 AS hours_since_log
FROM g
