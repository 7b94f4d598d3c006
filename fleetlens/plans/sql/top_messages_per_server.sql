-- The five most frequent message ids per server over distinct events, with the English template.
WITH e AS (SELECT * FROM error_log QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
c AS (SELECT server_name, message_id, count(*) AS events FROM e GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY server_name ORDER BY events DESC, message_id) AS rn FROM c)
SELECT server_name, CAST(rn AS INTEGER) AS rank, message_id, events,
       (SELECT min(template) FROM message_catalog m WHERE m.message_id = r.message_id AND m.language_id = 1033) AS template
FROM r WHERE rn <= 5
