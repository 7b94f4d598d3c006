-- Line patterns: a word stays if a twentieth of all lines have it at this place and are as long; others become %s.
WITH l AS (SELECT row_number() OVER () AS line, logged_at, string_split(message_text, ' ') AS words FROM error_log),
w AS (SELECT line, logged_at, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM l),
c AS (SELECT *, count(*) OVER (PARTITION BY size, place, word) / (SELECT count(*) FROM l) >= 0.05::DOUBLE AS fixed FROM w),
t AS (SELECT line, any_value(logged_at) AS logged_at, string_agg(CASE WHEN fixed THEN word ELSE '%s' END, ' ' ORDER BY place) AS template FROM c GROUP BY 1)
SELECT template, count(*) AS lines, min(logged_at) AS first_logged, max(logged_at) AS last_logged FROM t GROUP BY 1
