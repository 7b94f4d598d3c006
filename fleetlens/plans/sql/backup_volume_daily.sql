-- Daily backups and bytes per server and type.
SELECT server_name, CAST(backup_start_date AS DATE) AS day, type, count(*) AS backups,
       CAST(sum(backup_size) AS BIGINT) AS total_bytes, max(backup_size) AS max_bytes,
       count(*) FILTER (WHERE is_copy_only) AS copy_only
FROM backup_sets GROUP BY ALL
