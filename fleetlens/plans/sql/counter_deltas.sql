-- Change and per-second rate of each cumulative counter since its previous distinct sample; a drop is a reset.
WITH s AS (SELECT DISTINCT server_name, object_name, counter_name, instance_name, collection_date, cntr_value
           FROM perf_counters WHERE cntr_type = 272696576),
p AS (
  SELECT *, lag(cntr_value) OVER w AS pv, lag(collection_date) OVER w AS pd FROM s
  WINDOW w AS (PARTITION BY server_name, object_name, counter_name, instance_name ORDER BY collection_date)
)
SELECT server_name, object_name, counter_name, instance_name, collection_date, cntr_value,
       CASE WHEN pv IS NULL THEN NULL WHEN cntr_value >= pv THEN cntr_value - pv ELSE cntr_value END AS delta,
       CASE WHEN pv IS NULL THEN NULL
            ELSE (CASE WHEN cntr_value >= pv THEN cntr_value - pv ELSE cntr_value END)
                 / (epoch_us(collection_date) - epoch_us(pd)) * 1e6 END AS rate
FROM p
