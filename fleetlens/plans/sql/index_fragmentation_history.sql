-- Per index: runs, rebuilds, reorganizations, last start and last reported fragmentation and pages.
WITH d AS (SELECT DISTINCT id, database_name, schema_name, object_name, index_name, command, start_time, extended_info
           FROM command_log
           WHERE command_type = 'ALTER_INDEX' AND object_name IS NOT NULL AND index_name IS NOT NULL),
x AS (SELECT *,
        TRY_CAST(nullif(regexp_extract(extended_info, '<Fragmentation>\s*([^<]*?)\s*</Fragmentation>', 1), '') AS DOUBLE)
          AS frag,
        TRY_CAST(nullif(regexp_extract(extended_info, '<PageCount>\s*([^<]*?)\s*</PageCount>', 1), '') AS BIGINT) AS pages
      FROM d)
SELECT database_name, schema_name, object_name, index_name, count(*) AS runs,
       count(*) FILTER (WHERE contains(command, ' REBUILD')) AS rebuilds,
       count(*) FILTER (WHERE contains(command, ' REORGANIZE')) AS reorganizes,
       max(start_time) AS last_start,
       arg_max(frag, epoch_us(start_time) * 0 + epoch_us(start_time)) FILTER (WHERE frag IS NOT NULL
         AND (start_time, id) = (SELECT max((x2.start_time, x2.id)) FROM x x2
                                  WHERE x2.frag IS NOT NULL AND x2.database_name = x.database_name
                                    AND x2.schema_name IS NOT DISTINCT FROM x.schema_name
                                    AND x2.object_name = x.object_name AND x2.index_name = x.index_name))
         AS last_fragmentation,
       arg_max(pages, epoch_us(start_time)) FILTER (WHERE pages IS NOT NULL
         AND (start_time, id) = (SELECT max((x2.start_time, x2.id)) FROM x x2
                                  WHERE x2.pages IS NOT NULL AND x2.database_name = x.database_name
                                    AND x2.schema_name IS NOT DISTINCT FROM x.schema_name
                                    AND x2.object_name = x.object_name AND x2.index_name = x.index_name))
         AS last_pages
FROM x GROUP BY ALL
