WITH runs AS (
  SELECT DISTINCT instance_id, job_id, server AS server_name, s AS started,
         s + to_seconds(run_duration // 10000 * 3600 + run_duration // 100 % 100 * 60 + run_duration % 100) AS ended
  FROM (SELECT *, strptime(run_date::VARCHAR || lpad(run_time::VARCHAR, 6, '0'), '%Y%m%d%H%M%S') AS s FROM job_history)
  WHERE step_id = 0 AND run_status = 0),
e AS (SELECT instance_id, count(DISTINCT event_id) AS events, max(severity) AS worst_severity,
             min_by(message_id, (-severity, message_id)) AS worst_message_id
      FROM runs JOIN error_log USING (server_name) WHERE logged_at BETWEEN started AND ended GROUP BY 1),
b AS (SELECT instance_id, count(*) AS blocked_sessions FROM runs JOIN session_snapshots USING (server_name)
      WHERE collection_time BETWEEN started AND ended AND blocking_session_id NOT IN (0, session_id) GROUP BY 1),
c AS (SELECT instance_id, count(DISTINCT id) AS commands, count(DISTINCT id) FILTER (error_number <> 0) AS failed_commands
      FROM runs JOIN command_log USING (server_name) WHERE start_time <= ended AND end_time >= started GROUP BY 1)
SELECT instance_id, job_id, server_name, started, ended, coalesce(events, 0) AS events, worst_severity, worst_message_id,
       coalesce(blocked_sessions, 0) AS blocked_sessions, coalesce(commands, 0) AS commands, coalesce(failed_commands, 0) AS failed_commands
FROM runs LEFT JOIN e USING (instance_id) LEFT JOIN b USING (instance_id) LEFT JOIN c USING (instance_id)
