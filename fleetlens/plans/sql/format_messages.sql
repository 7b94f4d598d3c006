-- Each event's English template with its %s slots filled by the event's arguments, left to right.
WITH e AS (SELECT * FROM error_log QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
t AS (SELECT DISTINCT message_id, template FROM message_catalog WHERE language_id = 1033),
p AS (SELECT e.event_id, e.logged_at, e.server_name, e.message_id, e.args, t.template,
             string_split(t.template, '%s') AS parts FROM e LEFT JOIN t USING (message_id))
SELECT event_id, logged_at, server_name, message_id,
       CASE WHEN template IS NOT NULL THEN
         list_aggregate(list_transform(generate_series(1, len(parts)),
             lambda i: parts[i] || CASE WHEN i < len(parts) THEN coalesce(args[i], '') ELSE '' END), 'string_agg', '')
       END AS text
FROM p
