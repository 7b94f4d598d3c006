-- Greedy throttle: per alert, walk from the first firing to the first firing at least delay seconds later.
WITH RECURSIVE e AS (SELECT * FROM error_log QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
f AS (
  SELECT e.event_id, r.alert_name, e.logged_at, r.delay_between_responses AS delay,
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
)
SELECT f.event_id, f.alert_name, f.logged_at FROM f JOIN walk USING (alert_name, rn)
UNION ALL
SELECT event_id, alert_name, logged_at FROM f WHERE delay <= 0
