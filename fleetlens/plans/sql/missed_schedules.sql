-- Occurrences of the first week of September 2026 with no outcome row of the job starting within ten minutes.
WITH a AS (SELECT job_id, enabled AS job_enabled, unnest(schedules) AS s FROM jobs),
cnt AS (SELECT s.schedule_id, count(DISTINCT job_id) AS job_count FROM a GROUP BY 1),
live AS (
  SELECT job_id, s.*,
         make_date(s.active_start_date // 10000, s.active_start_date // 100 % 100, s.active_start_date % 100) AS d0,
         try_strptime(CAST(s.active_end_date AS VARCHAR), '%Y%m%d')::DATE AS d1,
         s.active_start_time // 10000 * 3600 + s.active_start_time // 100 % 100 * 60 + s.active_start_time % 100 AS t0,
         s.active_end_time // 10000 * 3600 + s.active_end_time // 100 % 100 * 60 + s.active_end_time % 100 AS t1
  FROM a WHERE job_enabled AND s.enabled
),
days AS (
  SELECT live.*, CAST(d AS DATE) AS day
  FROM live, generate_series(DATE '2026-09-01', DATE '2026-09-08', INTERVAL 1 DAY) g(d)
  WHERE CAST(d AS DATE) >= d0 AND (d1 IS NULL OR CAST(d AS DATE) <= d1)
),
due AS (
  SELECT * FROM days
  WHERE (freq_type = 1 AND day = d0)
     OR (freq_type = 4 AND (day - d0) % greatest(freq_interval, 1) = 0)
     OR (freq_type = 8 AND (freq_interval & CAST(pow(2, dayofweek(day)) AS INTEGER)) <> 0
         AND ((day - (d0 - dayofweek(d0)::INTEGER)) // 7) % greatest(coalesce(freq_recurrence_factor, 0), 1) = 0)
),
secs AS (
  SELECT job_id, schedule_id, day,
         unnest(CASE WHEN freq_type <> 1 AND freq_subday_type IN (4, 8) AND freq_subday_interval > 0 AND t1 >= t0
                     THEN range(t0, t1 + 1, freq_subday_interval * CASE freq_subday_type WHEN 4 THEN 60 ELSE 3600 END)
                     ELSE [t0] END) AS sec
  FROM due
),
occ AS (
  SELECT DISTINCT job_id, schedule_id, CAST(day AS TIMESTAMP) + to_seconds(sec) AS due_at FROM secs
),
occw AS (
  SELECT o.job_id, o.schedule_id, o.due_at FROM occ o
  WHERE o.due_at >= TIMESTAMP '2026-09-01 00:00:00' AND o.due_at < TIMESTAMP '2026-09-08 00:00:00'
),
starts AS (
  SELECT job_id, try(make_timestamp(run_date // 10000, run_date // 100 % 100, run_date % 100,
                     run_time // 10000, run_time // 100 % 100, run_time % 100)) AS started
  FROM job_history WHERE step_id = 0
)
SELECT * FROM occw o
WHERE NOT EXISTS (SELECT 1 FROM starts s WHERE s.job_id = o.job_id AND s.started >= o.due_at
                  AND s.started < o.due_at + INTERVAL 10 MINUTE)
