-- Per message id: events with no catalog row in any language, and events whose severity differs from English.
WITH e AS (SELECT * FROM error_log QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
x AS (SELECT e.message_id,
             NOT EXISTS (SELECT 1 FROM message_catalog m WHERE m.message_id = e.message_id) AS missing,
             e.severity <> (SELECT min(severity) FROM message_catalog m
                            WHERE m.message_id = e.message_id AND m.language_id = 1033) AS mismatch
      FROM e)
SELECT message_id, count(*) FILTER (WHERE missing) AS missing,
       count(*) FILTER (WHERE coalesce(mismatch, false)) AS severity_mismatch
FROM x GROUP BY message_id HAVING count(*) FILTER (WHERE missing) > 0 OR count(*) FILTER (WHERE coalesce(mismatch, false)) > 0
