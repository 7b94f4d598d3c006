WITH RECURSIVE backups AS (
  SELECT *, coalesce(backup_finish_date < TIMESTAMP '2026-09-15 00:00:00', false) AS old,
         backup_finish_date IS NOT NULL AND media_set_id IN (SELECT media_set_id FROM backup_media) AS usable
  FROM backup_sets
), rests AS (
  SELECT b.backup_set_id AS id, p.backup_set_id AS base, p.backup_start_date AS started, p.old
  FROM backups b JOIN backups p ON b.database_name = p.database_name
   AND (b.type = 'I' AND p.type = 'D' AND p.first_lsn = b.database_backup_lsn
        OR b.type = 'L' AND p.type IN ('D', 'I', 'L') AND p.last_lsn >= b.first_lsn AND p.last_lsn < b.last_lsn)
  WHERE b.usable AND p.usable
), restorable AS (
  SELECT backup_set_id AS id FROM backups WHERE type = 'D' AND usable
  UNION
  SELECT rests.id FROM rests JOIN restorable r ON rests.base = r.id
), needs AS (
  SELECT id, max_by(base, (started, base)) AS base FROM rests
  WHERE old AND base IN (SELECT id FROM restorable) GROUP BY id
), stays AS (
  SELECT backup_set_id AS id, media_set_id FROM backups WHERE NOT old
  UNION
  SELECT b.backup_set_id, b.media_set_id FROM stays s LEFT JOIN needs n ON n.id = s.id
  JOIN backups b ON b.media_set_id = s.media_set_id OR b.backup_set_id = n.base
)
SELECT database_name, backup_set_id, type, backup_size, backup_set_id NOT IN (SELECT id FROM stays) AS can_go FROM backups WHERE old
