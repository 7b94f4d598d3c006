-- Runs reassembled from distinct step rows: each outcome row closes the steps since the previous one.
WITH h AS (SELECT DISTINCT * FROM job_history),
t AS (
  SELECT *, make_timestamp(run_date // 10000, run_date // 100 % 100, run_date % 100,
                           run_time // 10000, run_time // 100 % 100, run_time % 100) AS ts,
         min(CASE WHEN step_id = 0 THEN instance_id END)
           OVER (PARTITION BY job_id ORDER BY instance_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS run_id
  FROM h
),
steps AS (
  SELECT job_id, run_id, min(instance_id) AS first_instance_id, arg_min(ts, instance_id) AS start,
         CAST(count(*) AS INTEGER) AS steps, min(CASE WHEN run_status = 0 THEN step_id END) AS failed_step
  FROM t WHERE step_id > 0 GROUP BY job_id, run_id
),
outc AS (SELECT * FROM t WHERE step_id = 0)
SELECT coalesce(s.job_id, o.job_id) AS job_id, coalesce(s.first_instance_id, o.instance_id) AS first_instance_id,
       o.instance_id AS run_instance_id, o.run_status AS outcome, coalesce(s.start, o.ts) AS start,
       coalesce(s.steps, 0) AS steps, s.failed_step,
       CAST(o.run_duration // 10000 * 3600 + o.run_duration // 100 % 100 * 60 + o.run_duration % 100 AS INTEGER)
         AS duration_sec
FROM steps s FULL JOIN outc o ON s.run_id = o.instance_id
