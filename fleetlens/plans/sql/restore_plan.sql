-- Ordered restore script per database at 2026-09-20 12:00: full with moves, differential, logs, recovery.
WITH h AS (
  SELECT s.backup_set_id, s.database_name, s.type, s.backup_start_date,
         (SELECT string_agg('DISK = ''' || replace(m.physical_device_name, '''', '''''') || '''', ', '
                            ORDER BY m.family_sequence_number, m.physical_device_name)
            FROM backup_media m WHERE m.media_set_id = s.media_set_id) AS disks
  FROM backup_sets s WHERE s.media_set_id IN (SELECT media_set_id FROM backup_media)),
req AS (SELECT DISTINCT database_name, TIMESTAMP '2026-09-20 12:00:00' AS rp FROM backup_sets),
fr AS (SELECT r.database_name, r.rp, h.backup_set_id, h.backup_start_date, h.disks,
              row_number() OVER (PARTITION BY r.database_name
                                 ORDER BY h.backup_start_date DESC, h.backup_set_id DESC) AS rn
       FROM req r JOIN h ON h.database_name = r.database_name AND h.type = 'D' AND h.backup_start_date < r.rp),
f AS (SELECT * FROM fr WHERE rn = 1),
dr AS (SELECT f.database_name, h.backup_set_id, h.backup_start_date, h.disks,
              row_number() OVER (PARTITION BY f.database_name
                                 ORDER BY h.backup_start_date DESC, h.backup_set_id DESC) AS rn
       FROM f JOIN h ON h.database_name = f.database_name AND h.type = 'I'
                    AND h.backup_start_date >= f.backup_start_date AND h.backup_start_date < f.rp),
d AS (SELECT * FROM dr WHERE rn = 1),
b AS (SELECT f.database_name, f.rp, coalesce(d.backup_start_date, f.backup_start_date) AS base
      FROM f LEFT JOIN d USING (database_name)),
lg AS (SELECT b.database_name, b.rp, h.backup_set_id, h.backup_start_date, h.disks,
              row_number() OVER (PARTITION BY b.database_name ORDER BY h.backup_start_date, h.backup_set_id) AS seq,
              sum(CASE WHEN h.backup_start_date > b.rp THEN 1 ELSE 0 END) OVER (
                PARTITION BY b.database_name ORDER BY h.backup_start_date, h.backup_set_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS past_before
       FROM b JOIN h ON h.database_name = b.database_name AND h.type = 'L' AND h.backup_start_date >= b.base),
chain AS (SELECT * FROM lg WHERE coalesce(past_before, 0) = 0),
files AS (
  SELECT database_name, file_id, logical_name, physical_name,
         regexp_extract(physical_name, '([^/\\]*)$', 1) AS fname
  FROM database_files WHERE logical_name IS NOT NULL AND physical_name IS NOT NULL),
moves AS (
  SELECT database_name,
         string_agg(', MOVE N''' || replace(logical_name, '''', '''''') || ''' TO N''' || replace(
                      CASE WHEN position('.' IN fname) > 0
                           THEN left(physical_name, length(physical_name) - position('.' IN reverse(fname)))
                                || '_Restored' || right(fname, position('.' IN reverse(fname)))
                           ELSE physical_name || '_Restored' END, '''', '''''') || '''', '' ORDER BY file_id) AS mv
  FROM files GROUP BY database_name),
info AS (
  SELECT f.database_name, f.rp, f.backup_set_id AS full_id, f.backup_start_date AS full_start, f.disks AS full_disks,
         d.backup_set_id AS diff_id, d.backup_start_date AS diff_start, d.disks AS diff_disks,
         CASE WHEN d.backup_set_id IS NULL THEN 0 ELSE 1 END AS has_diff,
         (SELECT count(*) FROM chain c WHERE c.database_name = f.database_name) AS n_logs,
         CASE WHEN EXISTS (SELECT 1 FROM chain c WHERE c.database_name = f.database_name AND c.backup_start_date > f.rp)
              THEN 'COVERED' ELSE 'OPEN_TAIL' END AS status,
         CASE WHEN regexp_matches(f.database_name || '_Restored', '^[A-Za-z_][A-Za-z0-9_@$#]*$')
              THEN f.database_name || '_Restored'
              ELSE '[' || replace(f.database_name || '_Restored', ']', ']]') || ']' END AS tgt,
         ' WITH FILE = 1, NORECOVERY, NOUNLOAD, REPLACE, STATS = 5, STOPAT = '''
           || strftime(f.rp, '%Y-%m-%dT%H:%M:%S.%g') || '''' AS opts,
         m.mv
  FROM f LEFT JOIN d USING (database_name) LEFT JOIN moves m USING (database_name))
SELECT database_name, 1 AS step_no, 'FULL' AS step_type, full_id AS backup_set_id, full_start AS backup_start_date,
       status, 'RESTORE DATABASE ' || tgt || ' FROM ' || full_disks || opts || coalesce(mv, '') AS statement
FROM info
UNION ALL
SELECT database_name, 2, 'DIFF', diff_id, diff_start, status,
       'RESTORE DATABASE ' || tgt || ' FROM ' || diff_disks || opts || ';'
FROM info WHERE has_diff = 1
UNION ALL
SELECT c.database_name, CAST(1 + i.has_diff + c.seq AS INTEGER), 'LOG', c.backup_set_id, c.backup_start_date, i.status,
       'RESTORE LOG ' || i.tgt || ' FROM ' || c.disks || i.opts || ';'
FROM chain c JOIN info i USING (database_name)
UNION ALL
SELECT database_name, CAST(2 + has_diff + n_logs AS INTEGER), 'RECOVERY', NULL, NULL, status,
       'RESTORE DATABASE ' || tgt || ' WITH RECOVERY;'
FROM info
UNION ALL
SELECT r.database_name, 1, 'NONE', NULL, NULL, 'NO_FULL', NULL
FROM req r WHERE r.database_name NOT IN (SELECT database_name FROM f)
