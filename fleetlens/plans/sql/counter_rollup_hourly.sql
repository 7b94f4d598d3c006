-- Hourly sums of cumulative deltas and means of point values per counter series.
WITH s AS (SELECT DISTINCT server_name, object_name, counter_name, instance_name, collection_date, cntr_value,
                  cntr_type
           FROM perf_counters WHERE cntr_type IN (272696576, 65792)),
p AS (
  SELECT *, lag(cntr_value) OVER w AS pv FROM s
  WINDOW w AS (PARTITION BY server_name, object_name, counter_name, instance_name, cntr_type ORDER BY collection_date)
)
SELECT server_name, object_name, counter_name, instance_name, date_trunc('hour', collection_date) AS hour,
       count(*) AS samples,
       CASE WHEN cntr_type = 272696576 THEN CAST(sum(CASE WHEN pv IS NULL THEN NULL WHEN cntr_value >= pv
                                                      THEN cntr_value - pv ELSE cntr_value END) AS BIGINT) END AS total,
       CASE WHEN cntr_type = 65792 THEN avg(cntr_value) END AS average
FROM p GROUP BY server_name, object_name, counter_name, instance_name, date_trunc('hour', collection_date), cntr_type
