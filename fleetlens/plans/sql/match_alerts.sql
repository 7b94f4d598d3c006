-- One firing per first delivery and enabled rule matching by message id, or by severity for id-less rules.
WITH e AS (SELECT * FROM error_log QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1)
SELECT e.event_id, r.alert_name, e.logged_at, e.server_name, e.message_id, e.severity, r.notification_message, r.job_name
FROM e JOIN alert_rules r
  ON r.enabled
 AND ((r.message_id <> 0 AND r.message_id = e.message_id) OR (r.message_id = 0 AND r.severity = e.severity))
 AND (r.database_name IS NULL OR contains(e.message_text, r.database_name))
 AND (r.event_keyword IS NULL OR contains(e.message_text, r.event_keyword))
