-- Cumulative counter samples lower than the previous distinct sample of their series.
WITH s AS (SELECT DISTINCT server_name, object_name, counter_name, instance_name, collection_date, cntr_value
           FROM perf_counters WHERE cntr_type = 272696576),
p AS (
  SELECT *, lag(cntr_value) OVER w AS pv, lag(collection_date) OVER w AS pd FROM s
  WINDOW w AS (PARTITION BY server_name, object_name, counter_name, instance_name ORDER BY collection_date)
)
SELECT server_name, object_name, counter_name, instance_name, collection_date, pd AS previous_date,
       pv AS previous_value, cntr_value
FROM p WHERE cntr_value < pv
