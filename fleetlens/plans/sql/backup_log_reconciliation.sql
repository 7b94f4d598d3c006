-- Backup commands matched to the nearest backup set of their database and type within 60 seconds.
WITH c AS (SELECT DISTINCT id, database_name, command_type, start_time FROM command_log
           WHERE command_type IN ('BACKUP_LOG', 'BACKUP_DATABASE')),
m AS (SELECT c.id, s.backup_set_id,
             row_number() OVER (PARTITION BY c.id
                                ORDER BY abs(epoch_us(s.backup_start_date) - epoch_us(c.start_time)), s.backup_set_id)
               AS rn
      FROM c JOIN backup_sets s
        ON s.database_name = c.database_name
       AND s.type = CASE c.command_type WHEN 'BACKUP_LOG' THEN 'L' ELSE 'D' END
       AND abs(epoch_us(s.backup_start_date) - epoch_us(c.start_time)) <= 60000000)
SELECT c.id, c.database_name, c.command_type, c.start_time, m.backup_set_id, m.backup_set_id IS NOT NULL AS matched
FROM c LEFT JOIN m ON m.id = c.id AND m.rn = 1
