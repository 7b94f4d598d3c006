-- Restore target per file: '_Restored' before the last dot of the file name, else appended.
WITH f AS (
  SELECT database_id, file_id, database_name, logical_name, physical_name,
         regexp_extract(physical_name, '([^/\\]*)$', 1) AS fname
  FROM database_files WHERE logical_name IS NOT NULL AND physical_name IS NOT NULL),
t AS (
  SELECT *, CASE WHEN position('.' IN fname) > 0
                 THEN left(physical_name, length(physical_name) - position('.' IN reverse(fname)))
                      || '_Restored' || right(fname, position('.' IN reverse(fname)))
                 ELSE physical_name || '_Restored' END AS target_path
  FROM f)
SELECT database_id, file_id, database_name, logical_name, physical_name, target_path,
       ', MOVE N''' || replace(logical_name, '''', '''''') || ''' TO N'''
         || replace(target_path, '''', '''''') || '''' AS move_clause
FROM t
