-- Streaks of two or more consecutive snapshots of a server in which a session sleeps with an open transaction.
WITH snaps AS (
  SELECT server_name, collection_time, row_number() OVER (PARTITION BY server_name ORDER BY collection_time) AS snap
  FROM (SELECT DISTINCT server_name, collection_time FROM session_snapshots)
),
hits AS (
  SELECT s.server_name, s.session_id, s.login_name, s.collection_time, n.snap,
         n.snap - row_number() OVER (PARTITION BY s.server_name, s.session_id, s.login_name ORDER BY n.snap) AS island
  FROM session_snapshots s JOIN snaps n USING (server_name, collection_time)
  WHERE s.status = 'sleeping' AND s.open_tran_count > 0
)
SELECT server_name, session_id, login_name, min(collection_time) AS first_seen, max(collection_time) AS last_seen,
       CAST(count(*) AS INTEGER) AS snapshots
FROM hits GROUP BY server_name, session_id, login_name, island
HAVING count(*) >= 2
