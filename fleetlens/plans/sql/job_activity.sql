-- Latest run (outcome or in-progress row) of each job started by the as-of time, and the job's state then.
WITH runs AS (
  SELECT job_id, instance_id, run_status,
         make_timestamp(run_date // 10000, run_date // 100 % 100, run_date % 100,
                        run_time // 10000, run_time // 100 % 100, run_time % 100) AS start
  FROM job_history WHERE step_id = 0 OR run_status = 4
),
latest AS (
  SELECT * FROM runs WHERE start <= TIMESTAMP '2026-09-20 12:00:00'
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY start DESC, instance_id DESC) = 1
)
SELECT j.job_id, j.job_name, j.owner_login, j.enabled, l.start AS last_run_start, l.run_status AS last_status,
       CASE WHEN l.job_id IS NULL THEN 'never run' WHEN l.run_status = 4 THEN 'executing' ELSE 'idle' END AS state
FROM jobs j LEFT JOIN latest l USING (job_id)
