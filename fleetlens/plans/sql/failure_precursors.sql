-- How often each message is followed by a failed job run on its server within an hour, compared with any message.
WITH f AS (
  SELECT DISTINCT instance_id, server AS server_name, strptime(run_date::VARCHAR || lpad(run_time::VARCHAR, 6, '0'), '%Y%m%d%H%M%S') AS failed_at
  FROM job_history WHERE step_id = 0 AND run_status = 0),
p AS (SELECT message_id, event_id, instance_id FROM error_log l LEFT JOIN f
      ON l.server_name = f.server_name AND failed_at > logged_at AND failed_at <= logged_at + INTERVAL 1 HOUR),
m AS (SELECT message_id, count(DISTINCT event_id) AS events, count(DISTINCT event_id) FILTER (instance_id IS NOT NULL) AS followed,
             count(DISTINCT instance_id) AS failures FROM p GROUP BY 1),
u AS (SELECT count(DISTINCT event_id) FILTER (instance_id IS NOT NULL) / count(DISTINCT event_id) AS usual FROM p)
SELECT message_id, events, followed, failures, followed / events AS share, followed / events / nullif(usual, 0) AS lift FROM m, u
