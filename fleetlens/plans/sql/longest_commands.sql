-- The five longest finished commands per database; ties to the smaller id.
WITH d AS (SELECT DISTINCT id, database_name, command_type, start_time, end_time
           FROM command_log WHERE end_time IS NOT NULL),
r AS (SELECT *, epoch_us(end_time) - epoch_us(start_time) AS duration_us FROM d)
SELECT a.database_name, CAST(1 + (SELECT count(*) FROM r b WHERE b.database_name = a.database_name
                                   AND (b.duration_us > a.duration_us
                                        OR (b.duration_us = a.duration_us AND b.id < a.id))) AS INTEGER) AS rank,
       a.id, a.command_type, a.duration_us
FROM r a WHERE rank <= 5
