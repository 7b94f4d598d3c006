-- Sessions of each server's latest snapshot taken by 2026-09-20 12:00.
WITH latest AS (
  SELECT server_name, max(collection_time) AS collection_time FROM session_snapshots
  WHERE collection_time <= TIMESTAMP '2026-09-20 12:00:00' GROUP BY server_name
)
SELECT s.server_name, s.collection_time, s.session_id, s.login_name, s.database_name, s.status, s.command,
       s.blocking_session_id
FROM session_snapshots s JOIN latest USING (server_name, collection_time)
