-- Rows, NULLs, distinct values, minimum and maximum of every atomic column of the profiled tables.
SELECT 'command_log' AS table_name, 'id' AS column_name, count(*) AS rows, count(*) - count(id) AS nulls,
       count(DISTINCT id) AS distinct, CAST(min(id) AS VARCHAR) AS min_value, CAST(max(id) AS VARCHAR) AS max_value
FROM command_log
UNION ALL
SELECT 'command_log' AS table_name, 'database_name' AS column_name, count(*) AS rows, count(*) - count(database_name) AS nulls,
       count(DISTINCT database_name) AS distinct, CAST(min(database_name) AS VARCHAR) AS min_value, CAST(max(database_name) AS VARCHAR) AS max_value
FROM command_log
UNION ALL
SELECT 'command_log' AS table_name, 'server_name' AS column_name, count(*) AS rows, count(*) - count(server_name) AS nulls,
       count(DISTINCT server_name) AS distinct, CAST(min(server_name) AS VARCHAR) AS min_value, CAST(max(server_name) AS VARCHAR) AS max_value
FROM command_log
UNION ALL
SELECT 'command_log' AS table_name, 'schema_name' AS column_name, count(*) AS rows, count(*) - count(schema_name) AS nulls,
       count(DISTINCT schema_name) AS distinct, CAST(min(schema_name) AS VARCHAR) AS min_value, CAST(max(schema_name) AS VARCHAR) AS max_value
FROM command_log
UNION ALL
SELECT 'command_log' AS table_name, 'object_name' AS column_name, count(*) AS rows, count(*) - count(object_name) AS nulls,
       count(DISTINCT object_name) AS distinct, CAST(min(object_name) AS VARCHAR) AS min_value, CAST(max(object_name) AS VARCHAR) AS max_value
FROM command_log
UNION ALL
SELECT 'command_log' AS table_name, 'object_type' AS column_name, count(*) AS rows, count(*) - count(object_type) AS nulls,
       count(DISTINCT object_type) AS distinct, CAST(min(object_type) AS VARCHAR) AS min_value, CAST(max(object_type) AS VARCHAR) AS max_value
FROM command_log
UNION ALL
SELECT 'command_log' AS table_name, 'index_name' AS column_name, count(*) AS rows, count(*) - count(index_name) AS nulls,
       count(DISTINCT index_name) AS distinct, CAST(min(index_name) AS VARCHAR) AS min_value, CAST(max(index_name) AS VARCHAR) AS max_value
FROM command_log
UNION ALL
SELECT 'command_log' AS table_name, 'index_type' AS column_name, count(*) AS rows, count(*) - count(index_type) AS nulls,
       count(DISTINCT index_type) AS distinct, CAST(min(index_type) AS VARCHAR) AS min_value, CAST(max(index_type) AS VARCHAR) AS max_value
FROM command_log
UNION ALL
SELECT 'command_log' AS table_name, 'statistics_name' AS column_name, count(*) AS rows, count(*) - count(statistics_name) AS nulls,
       count(DISTINCT statistics_name) AS distinct, CAST(min(statistics_name) AS VARCHAR) AS min_value, CAST(max(statistics_name) AS VARCHAR) AS max_value
FROM command_log
UNION ALL
SELECT 'command_log' AS table_name, 'partition_number' AS column_name, count(*) AS rows, count(*) - count(partition_number) AS nulls,
       count(DISTINCT partition_number) AS distinct, CAST(min(partition_number) AS VARCHAR) AS min_value, CAST(max(partition_number) AS VARCHAR) AS max_value
FROM command_log
UNION ALL
SELECT 'command_log' AS table_name, 'extended_info' AS column_name, count(*) AS rows, count(*) - count(extended_info) AS nulls,
       count(DISTINCT extended_info) AS distinct, CAST(min(extended_info) AS VARCHAR) AS min_value, CAST(max(extended_info) AS VARCHAR) AS max_value
FROM command_log
UNION ALL
SELECT 'command_log' AS table_name, 'command' AS column_name, count(*) AS rows, count(*) - count(command) AS nulls,
       count(DISTINCT command) AS distinct, CAST(min(command) AS VARCHAR) AS min_value, CAST(max(command) AS VARCHAR) AS max_value
FROM command_log
UNION ALL
SELECT 'command_log' AS table_name, 'command_type' AS column_name, count(*) AS rows, count(*) - count(command_type) AS nulls,
       count(DISTINCT command_type) AS distinct, CAST(min(command_type) AS VARCHAR) AS min_value, CAST(max(command_type) AS VARCHAR) AS max_value
FROM command_log
UNION ALL
SELECT 'command_log' AS table_name, 'start_time' AS column_name, count(*) AS rows, count(*) - count(start_time) AS nulls,
       count(DISTINCT start_time) AS distinct, CAST(min(start_time) AS VARCHAR) AS min_value, CAST(max(start_time) AS VARCHAR) AS max_value
FROM command_log
UNION ALL
SELECT 'command_log' AS table_name, 'end_time' AS column_name, count(*) AS rows, count(*) - count(end_time) AS nulls,
       count(DISTINCT end_time) AS distinct, CAST(min(end_time) AS VARCHAR) AS min_value, CAST(max(end_time) AS VARCHAR) AS max_value
FROM command_log
UNION ALL
SELECT 'command_log' AS table_name, 'error_number' AS column_name, count(*) AS rows, count(*) - count(error_number) AS nulls,
       count(DISTINCT error_number) AS distinct, CAST(min(error_number) AS VARCHAR) AS min_value, CAST(max(error_number) AS VARCHAR) AS max_value
FROM command_log
UNION ALL
SELECT 'command_log' AS table_name, 'error_message' AS column_name, count(*) AS rows, count(*) - count(error_message) AS nulls,
       count(DISTINCT error_message) AS distinct, CAST(min(error_message) AS VARCHAR) AS min_value, CAST(max(error_message) AS VARCHAR) AS max_value
FROM command_log
UNION ALL
SELECT 'object_stats' AS table_name, 'database_name' AS column_name, count(*) AS rows, count(*) - count(database_name) AS nulls,
       count(DISTINCT database_name) AS distinct, CAST(min(database_name) AS VARCHAR) AS min_value, CAST(max(database_name) AS VARCHAR) AS max_value
FROM object_stats
UNION ALL
SELECT 'object_stats' AS table_name, 'database_id' AS column_name, count(*) AS rows, count(*) - count(database_id) AS nulls,
       count(DISTINCT database_id) AS distinct, CAST(min(database_id) AS VARCHAR) AS min_value, CAST(max(database_id) AS VARCHAR) AS max_value
FROM object_stats
UNION ALL
SELECT 'object_stats' AS table_name, 'server_name' AS column_name, count(*) AS rows, count(*) - count(server_name) AS nulls,
       count(DISTINCT server_name) AS distinct, CAST(min(server_name) AS VARCHAR) AS min_value, CAST(max(server_name) AS VARCHAR) AS max_value
FROM object_stats
UNION ALL
SELECT 'object_stats' AS table_name, 'object_id' AS column_name, count(*) AS rows, count(*) - count(object_id) AS nulls,
       count(DISTINCT object_id) AS distinct, CAST(min(object_id) AS VARCHAR) AS min_value, CAST(max(object_id) AS VARCHAR) AS max_value
FROM object_stats
UNION ALL
SELECT 'object_stats' AS table_name, 'schema_name' AS column_name, count(*) AS rows, count(*) - count(schema_name) AS nulls,
       count(DISTINCT schema_name) AS distinct, CAST(min(schema_name) AS VARCHAR) AS min_value, CAST(max(schema_name) AS VARCHAR) AS max_value
FROM object_stats
UNION ALL
SELECT 'object_stats' AS table_name, 'object_name' AS column_name, count(*) AS rows, count(*) - count(object_name) AS nulls,
       count(DISTINCT object_name) AS distinct, CAST(min(object_name) AS VARCHAR) AS min_value, CAST(max(object_name) AS VARCHAR) AS max_value
FROM object_stats
UNION ALL
SELECT 'object_stats' AS table_name, 'object_type_desc' AS column_name, count(*) AS rows, count(*) - count(object_type_desc) AS nulls,
       count(DISTINCT object_type_desc) AS distinct, CAST(min(object_type_desc) AS VARCHAR) AS min_value, CAST(max(object_type_desc) AS VARCHAR) AS max_value
FROM object_stats
UNION ALL
SELECT 'object_stats' AS table_name, 'index_id' AS column_name, count(*) AS rows, count(*) - count(index_id) AS nulls,
       count(DISTINCT index_id) AS distinct, CAST(min(index_id) AS VARCHAR) AS min_value, CAST(max(index_id) AS VARCHAR) AS max_value
FROM object_stats
UNION ALL
SELECT 'object_stats' AS table_name, 'index_type_desc' AS column_name, count(*) AS rows, count(*) - count(index_type_desc) AS nulls,
       count(DISTINCT index_type_desc) AS distinct, CAST(min(index_type_desc) AS VARCHAR) AS min_value, CAST(max(index_type_desc) AS VARCHAR) AS max_value
FROM object_stats
UNION ALL
SELECT 'object_stats' AS table_name, 'page_count' AS column_name, count(*) AS rows, count(*) - count(page_count) AS nulls,
       count(DISTINCT page_count) AS distinct, CAST(min(page_count) AS VARCHAR) AS min_value, CAST(max(page_count) AS VARCHAR) AS max_value
FROM object_stats
UNION ALL
SELECT 'object_stats' AS table_name, 'record_count' AS column_name, count(*) AS rows, count(*) - count(record_count) AS nulls,
       count(DISTINCT record_count) AS distinct, CAST(min(record_count) AS VARCHAR) AS min_value, CAST(max(record_count) AS VARCHAR) AS max_value
FROM object_stats
UNION ALL
SELECT 'object_stats' AS table_name, 'forwarded_record_count' AS column_name, count(*) AS rows, count(*) - count(forwarded_record_count) AS nulls,
       count(DISTINCT forwarded_record_count) AS distinct, CAST(min(forwarded_record_count) AS VARCHAR) AS min_value, CAST(max(forwarded_record_count) AS VARCHAR) AS max_value
FROM object_stats
UNION ALL
SELECT 'object_stats' AS table_name, 'collected_at' AS column_name, count(*) AS rows, count(*) - count(collected_at) AS nulls,
       count(DISTINCT collected_at) AS distinct, CAST(min(collected_at) AS VARCHAR) AS min_value, CAST(max(collected_at) AS VARCHAR) AS max_value
FROM object_stats
UNION ALL
SELECT 'backup_sets' AS table_name, 'backup_set_id' AS column_name, count(*) AS rows, count(*) - count(backup_set_id) AS nulls,
       count(DISTINCT backup_set_id) AS distinct, CAST(min(backup_set_id) AS VARCHAR) AS min_value, CAST(max(backup_set_id) AS VARCHAR) AS max_value
FROM backup_sets
UNION ALL
SELECT 'backup_sets' AS table_name, 'media_set_id' AS column_name, count(*) AS rows, count(*) - count(media_set_id) AS nulls,
       count(DISTINCT media_set_id) AS distinct, CAST(min(media_set_id) AS VARCHAR) AS min_value, CAST(max(media_set_id) AS VARCHAR) AS max_value
FROM backup_sets
UNION ALL
SELECT 'backup_sets' AS table_name, 'database_name' AS column_name, count(*) AS rows, count(*) - count(database_name) AS nulls,
       count(DISTINCT database_name) AS distinct, CAST(min(database_name) AS VARCHAR) AS min_value, CAST(max(database_name) AS VARCHAR) AS max_value
FROM backup_sets
UNION ALL
SELECT 'backup_sets' AS table_name, 'server_name' AS column_name, count(*) AS rows, count(*) - count(server_name) AS nulls,
       count(DISTINCT server_name) AS distinct, CAST(min(server_name) AS VARCHAR) AS min_value, CAST(max(server_name) AS VARCHAR) AS max_value
FROM backup_sets
UNION ALL
SELECT 'backup_sets' AS table_name, 'type' AS column_name, count(*) AS rows, count(*) - count(type) AS nulls,
       count(DISTINCT type) AS distinct, CAST(min(type) AS VARCHAR) AS min_value, CAST(max(type) AS VARCHAR) AS max_value
FROM backup_sets
UNION ALL
SELECT 'backup_sets' AS table_name, 'backup_start_date' AS column_name, count(*) AS rows, count(*) - count(backup_start_date) AS nulls,
       count(DISTINCT backup_start_date) AS distinct, CAST(min(backup_start_date) AS VARCHAR) AS min_value, CAST(max(backup_start_date) AS VARCHAR) AS max_value
FROM backup_sets
UNION ALL
SELECT 'backup_sets' AS table_name, 'backup_finish_date' AS column_name, count(*) AS rows, count(*) - count(backup_finish_date) AS nulls,
       count(DISTINCT backup_finish_date) AS distinct, CAST(min(backup_finish_date) AS VARCHAR) AS min_value, CAST(max(backup_finish_date) AS VARCHAR) AS max_value
FROM backup_sets
UNION ALL
SELECT 'backup_sets' AS table_name, 'first_lsn' AS column_name, count(*) AS rows, count(*) - count(first_lsn) AS nulls,
       count(DISTINCT first_lsn) AS distinct, CAST(min(first_lsn) AS VARCHAR) AS min_value, CAST(max(first_lsn) AS VARCHAR) AS max_value
FROM backup_sets
UNION ALL
SELECT 'backup_sets' AS table_name, 'last_lsn' AS column_name, count(*) AS rows, count(*) - count(last_lsn) AS nulls,
       count(DISTINCT last_lsn) AS distinct, CAST(min(last_lsn) AS VARCHAR) AS min_value, CAST(max(last_lsn) AS VARCHAR) AS max_value
FROM backup_sets
UNION ALL
SELECT 'backup_sets' AS table_name, 'database_backup_lsn' AS column_name, count(*) AS rows, count(*) - count(database_backup_lsn) AS nulls,
       count(DISTINCT database_backup_lsn) AS distinct, CAST(min(database_backup_lsn) AS VARCHAR) AS min_value, CAST(max(database_backup_lsn) AS VARCHAR) AS max_value
FROM backup_sets
UNION ALL
SELECT 'backup_sets' AS table_name, 'backup_size' AS column_name, count(*) AS rows, count(*) - count(backup_size) AS nulls,
       count(DISTINCT backup_size) AS distinct, CAST(min(backup_size) AS VARCHAR) AS min_value, CAST(max(backup_size) AS VARCHAR) AS max_value
FROM backup_sets
UNION ALL
SELECT 'backup_sets' AS table_name, 'is_copy_only' AS column_name, count(*) AS rows, count(*) - count(is_copy_only) AS nulls,
       count(DISTINCT is_copy_only) AS distinct, CAST(min(is_copy_only) AS VARCHAR) AS min_value, CAST(max(is_copy_only) AS VARCHAR) AS max_value
FROM backup_sets
UNION ALL
SELECT 'backup_sets' AS table_name, 'user_name' AS column_name, count(*) AS rows, count(*) - count(user_name) AS nulls,
       count(DISTINCT user_name) AS distinct, CAST(min(user_name) AS VARCHAR) AS min_value, CAST(max(user_name) AS VARCHAR) AS max_value
FROM backup_sets
