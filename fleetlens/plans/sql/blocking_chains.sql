-- Walk each blocked session's blockers within its snapshot until an unblocked or absent session, or a repeat.
WITH RECURSIVE b AS (
  SELECT server_name, collection_time, session_id, blocking_session_id AS blocker FROM session_snapshots
  WHERE blocking_session_id IS NOT NULL AND blocking_session_id <> 0 AND blocking_session_id <> session_id
),
walk(server_name, collection_time, session_id, cur, depth, seen, stop) AS (
  SELECT server_name, collection_time, session_id, blocker, 1, [session_id], NULL::VARCHAR FROM b
  UNION ALL
  SELECT w.server_name, w.collection_time, w.session_id, nb.blocker, w.depth + 1, list_append(w.seen, w.cur),
         CASE WHEN list_contains(w.seen, w.cur) THEN 'cycle' END
  FROM walk w JOIN b nb ON nb.server_name = w.server_name AND nb.collection_time = w.collection_time
                       AND nb.session_id = w.cur
  WHERE w.stop IS NULL
),
ends AS (
  SELECT w.*, EXISTS (SELECT 1 FROM b WHERE b.server_name = w.server_name AND b.collection_time = w.collection_time
                      AND b.session_id = w.cur) AS cur_blocked
  FROM walk w
)
SELECT server_name, collection_time, session_id,
       CASE WHEN stop = 'cycle' THEN NULL ELSE cur END AS head_session_id,
       CASE WHEN stop = 'cycle' THEN NULL ELSE depth END AS depth,
       coalesce(stop = 'cycle', false) AS cycle
FROM ends
WHERE stop = 'cycle' OR (stop IS NULL AND NOT cur_blocked)
