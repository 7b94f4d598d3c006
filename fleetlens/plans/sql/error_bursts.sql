-- Ten-minute windows starting at each whole minute with at least 20 events of one server and message id.
WITH e AS (SELECT * FROM error_log QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
w AS (SELECT server_name, message_id, date_trunc('minute', logged_at) - INTERVAL (k) MINUTE AS window_start
      FROM e, range(0, 10) t(k))
SELECT server_name, message_id, window_start, count(*) AS events FROM w GROUP BY ALL HAVING count(*) >= 20
