-- Job history left after purging the busiest job entirely and step 0 of the next two busiest.
WITH top AS (SELECT job_id, row_number() OVER (ORDER BY count(*) DESC, job_id) AS rn
             FROM job_history GROUP BY job_id QUALIFY rn <= 3)
SELECT instance_id, job_id, step_id, run_status, run_date, run_time FROM job_history h
WHERE NOT EXISTS (SELECT 1 FROM top t WHERE t.job_id = h.job_id AND (t.rn = 1 OR h.step_id = 0))
