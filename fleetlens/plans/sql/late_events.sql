-- First deliveries that arrived more than an hour after they were logged.
WITH e AS (SELECT * FROM error_log QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1)
SELECT event_id, server_name, logged_at, received_at, (epoch_us(received_at) - epoch_us(logged_at)) / 1e6 AS delay_sec
FROM e WHERE epoch_us(received_at) - epoch_us(logged_at) > 3600000000
