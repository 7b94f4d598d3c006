-- Fields of 'Error: %s, Severity: %s, State: %s. %s' in every delivered line; shortest non-empty fields first.
WITH m AS (SELECT event_id, received_at,
                  regexp_extract(message_text, '(?s)^Error: (.+?), Severity: (.+?), State: (.+?)\. (.*)$',
                                 ['a', 'b', 'c', 'd']) AS f,
                  regexp_matches(message_text, '(?s)^Error: (.+?), Severity: (.+?), State: (.+?)\. (.*)$') AS ok
           FROM error_log)
SELECT event_id, received_at, ok AS matched,
       CASE WHEN ok THEN f.a END AS message_no, CASE WHEN ok THEN f.b END AS severity_text,
       CASE WHEN ok THEN f.c END AS state_text, CASE WHEN ok THEN f.d END AS rest
FROM m
