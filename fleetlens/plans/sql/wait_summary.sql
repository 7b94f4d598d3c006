-- Per server, day and wait type: samples, total and largest wait.
SELECT server_name, CAST(collection_time AS DATE) AS day, wait_type, count(*) AS samples,
       CAST(sum(wait_ms) AS BIGINT) AS total_wait_ms, max(wait_ms) AS max_wait_ms
FROM session_snapshots WHERE wait_type IS NOT NULL
GROUP BY ALL
