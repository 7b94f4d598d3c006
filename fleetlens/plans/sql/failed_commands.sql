-- Commands that ended with an error, once per id.
SELECT DISTINCT id, database_name, command_type, start_time, error_number, error_message, command
FROM command_log WHERE error_number <> 0
