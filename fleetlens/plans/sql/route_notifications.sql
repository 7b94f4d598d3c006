-- Outbox rows of the throttled firings: one per enabled recipient and set method bit; pager only on duty.
WITH RECURSIVE e AS (SELECT * FROM error_log QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
f AS (
  SELECT e.event_id, r.alert_name, e.logged_at, r.delay_between_responses AS delay, r.notifications,
         row_number() OVER (PARTITION BY r.alert_name ORDER BY e.logged_at, e.event_id) AS rn
  FROM e JOIN alert_rules r
    ON r.enabled
   AND ((r.message_id <> 0 AND r.message_id = e.message_id) OR (r.message_id = 0 AND r.severity = e.severity))
   AND (r.database_name IS NULL OR contains(e.message_text, r.database_name))
   AND (r.event_keyword IS NULL OR contains(e.message_text, r.event_keyword))
),
nxt AS (
  SELECT a.alert_name, a.rn, min(b.rn) AS next_rn
  FROM f a JOIN f b ON a.alert_name = b.alert_name AND b.logged_at >= a.logged_at + to_seconds(a.delay)
  WHERE a.delay > 0
  GROUP BY a.alert_name, a.rn
),
walk(alert_name, rn) AS (
  SELECT alert_name, rn FROM f WHERE rn = 1 AND delay > 0
  UNION ALL
  SELECT n.alert_name, n.next_rn FROM walk w JOIN nxt n ON n.alert_name = w.alert_name AND n.rn = w.rn
),
kept AS (
  SELECT f.* FROM f JOIN walk USING (alert_name, rn)
  UNION ALL
  SELECT * FROM f WHERE delay <= 0
),
recip AS (SELECT event_id, alert_name, logged_at, unnest(notifications) AS n FROM kept),
m AS (SELECT * FROM (VALUES (1, 'e-mail'), (2, 'pager'), (4, 'net send')) t(bit, name)),
tod AS (
  SELECT r.*, m.name AS method,
         hour(logged_at) * 10000 + minute(logged_at) * 100 + second(logged_at) AS hhmmss,
         CAST(pow(2, dayofweek(logged_at)) AS INTEGER) AS day_bit
  FROM recip r JOIN m ON (r.n.notify_method & m.bit) <> 0
  WHERE r.n.operator_enabled
)
SELECT event_id, alert_name, n.operator_name, method,
       CASE method WHEN 'e-mail' THEN n.email_address WHEN 'pager' THEN n.pager_address END AS address,
       logged_at
FROM tod
WHERE method <> 'pager'
   OR coalesce((n.pager_days & day_bit) <> 0
       AND CASE WHEN n.pager_start_time <= n.pager_end_time
                THEN hhmmss BETWEEN n.pager_start_time AND n.pager_end_time
                ELSE hhmmss >= n.pager_start_time OR hhmmss <= n.pager_end_time END, false)
