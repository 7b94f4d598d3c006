-- Counter samples kept by a four-week retention at 2026-10-01 00:00.
SELECT * FROM perf_counters
WHERE collection_date >= TIMESTAMP '2026-09-03 00:00:00' OR collection_date IS NULL
