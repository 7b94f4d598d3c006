-- Backup sets that have media rows, with device paths ordered by family sequence, then path.
WITH d AS (
  SELECT media_set_id,
         list(physical_device_name ORDER BY family_sequence_number, physical_device_name) AS devices
  FROM backup_media GROUP BY media_set_id)
SELECT s.backup_set_id, s.database_name, s.type, s.backup_start_date, s.media_set_id, d.devices
FROM backup_sets s JOIN d USING (media_set_id)
