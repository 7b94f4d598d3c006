-- Per database and unbroken run of non-copy-only log backups: its logs, LSN range and span, and the
-- earliest full backup that finished before the run's last log began and whose last LSN the run holds.
WITH l AS (
  SELECT database_name, backup_set_id, backup_start_date, first_lsn, last_lsn,
         lag(backup_set_id) OVER w AS prev_id, lag(last_lsn) OVER w AS prev_last_lsn,
         row_number() OVER w AS rn
  FROM backup_sets WHERE type = 'L' AND NOT is_copy_only
  WINDOW w AS (PARTITION BY database_name ORDER BY backup_start_date, backup_set_id)),
s AS (
  SELECT *, CAST(sum(CASE WHEN prev_id IS NULL OR first_lsn IS DISTINCT FROM prev_last_lsn THEN 1 ELSE 0 END)
                 OVER (PARTITION BY database_name ORDER BY rn) AS INTEGER) AS segment_no
  FROM l),
seg AS (
  SELECT database_name, segment_no, count(*) AS logs,
         arg_min(backup_set_id, rn) AS first_log_id, arg_max(backup_set_id, rn) AS last_log_id,
         arg_min(first_lsn, rn) AS first_lsn, arg_max(last_lsn, rn) AS last_lsn,
         arg_min(backup_start_date, rn) AS segment_start, arg_max(backup_start_date, rn) AS segment_end
  FROM s GROUP BY database_name, segment_no),
f AS (
  SELECT database_name, backup_set_id AS full_id, backup_finish_date, last_lsn AS full_last_lsn
  FROM backup_sets WHERE type = 'D' AND backup_finish_date IS NOT NULL),
base AS (
  SELECT seg.database_name, segment_no,
         arg_min(full_id, (backup_finish_date, full_id)) AS base_full_id, min(backup_finish_date) AS window_start
  FROM f JOIN seg ON seg.database_name = f.database_name AND first_lsn <= full_last_lsn AND full_last_lsn < last_lsn
   AND segment_end >= backup_finish_date
  GROUP BY seg.database_name, segment_no)
SELECT seg.database_name, seg.segment_no, seg.logs, seg.first_log_id, seg.last_log_id, seg.first_lsn, seg.last_lsn,
       seg.segment_start, seg.segment_end, base.base_full_id, base.window_start
FROM seg LEFT JOIN base USING (database_name, segment_no)
