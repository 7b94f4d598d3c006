-- Per job and day over distinct outcome rows: runs, failures, cancels and failure share.
WITH o AS (SELECT DISTINCT * FROM job_history WHERE step_id = 0)
SELECT o.job_id, j.job_name, make_date(run_date // 10000, run_date // 100 % 100, run_date % 100) AS day,
       count(*) AS runs, count(*) FILTER (WHERE run_status = 0) AS failed,
       count(*) FILTER (WHERE run_status = 3) AS canceled,
       (count(*) FILTER (WHERE run_status = 0)) / count(*) AS failure_rate
FROM o LEFT JOIN jobs j USING (job_id)
GROUP BY ALL
