-- Per job step: entries, characters and first and last write of its log, over distinct step rows.
WITH s AS (
  SELECT DISTINCT * FROM job_history WHERE step_id > 0
)
SELECT s.job_id, j.job_name, s.step_id, count(*) AS entries, CAST(sum(length(s.message)) AS BIGINT) AS total_chars,
       min(make_timestamp(run_date // 10000, run_date // 100 % 100, run_date % 100,
                          run_time // 10000, run_time // 100 % 100, run_time % 100)) AS first_written,
       max(make_timestamp(run_date // 10000, run_date // 100 % 100, run_date % 100,
                          run_time // 10000, run_time // 100 % 100, run_time % 100)) AS last_written
FROM s LEFT JOIN jobs j USING (job_id)
GROUP BY s.job_id, j.job_name, s.step_id
