-- Failed-status history rows of known jobs, repeated deliveries kept.
SELECT h.instance_id, h.job_id, j.job_name, h.step_id, h.step_name, h.sql_message_id, h.sql_severity, h.run_status,
       make_timestamp(h.run_date // 10000, h.run_date // 100 % 100, h.run_date % 100,
                      h.run_time // 10000, h.run_time // 100 % 100, h.run_time % 100) AS run_start,
       h.message
FROM job_history h JOIN jobs j USING (job_id)
WHERE h.run_status = 0
