-- Pairs of finished commands of one database whose run times overlap.
WITH d AS (SELECT DISTINCT id, database_name, command_type, start_time, end_time
           FROM command_log WHERE end_time IS NOT NULL)
SELECT a.database_name, a.id AS id_a, b.id AS id_b, a.command_type AS type_a, b.command_type AS type_b,
       epoch_us(least(a.end_time, b.end_time)) - epoch_us(greatest(a.start_time, b.start_time)) AS overlap_us
FROM d a JOIN d b ON a.database_name = b.database_name AND a.id < b.id
                 AND a.start_time < b.end_time AND b.start_time < a.end_time
