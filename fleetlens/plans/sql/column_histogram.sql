-- Equal-depth histogram of object_stats.page_count with at most 200 steps.
WITH v AS (SELECT page_count AS v, count(*) AS eq FROM object_stats WHERE page_count IS NOT NULL GROUP BY 1),
r AS (
  SELECT v, eq, sum(eq) OVER (ORDER BY v) AS cum, row_number() OVER (ORDER BY v) AS ord,
         sum(eq) OVER () AS n, count(*) OVER () AS d
  FROM v
),
b AS (
  SELECT *, least(200, d) AS s FROM r
),
bounds AS (
  SELECT * FROM b WHERE floor(cum * s / n) > floor((cum - eq) * s / n)
)
SELECT CAST(row_number() OVER (ORDER BY v) AS INTEGER) AS step, v AS upper_bound, eq AS eq_rows,
       CAST(cum - eq - coalesce(lag(cum) OVER (ORDER BY v), 0) AS BIGINT) AS range_rows,
       CAST(ord - coalesce(lag(ord) OVER (ORDER BY v), 0) - 1 AS BIGINT) AS distinct_range
FROM bounds
