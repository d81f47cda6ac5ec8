WITH f AS (
    SELECT *, lag(timestamp) OVER (PARTITION BY metric ORDER BY timestamp) AS prev_ts
    FROM enriched WHERE is_anomaly),
g AS (
    SELECT *, sum(CASE WHEN prev_ts IS NULL OR epoch(timestamp) - epoch(prev_ts) > 60 THEN 1 ELSE 0 END)
              OVER (PARTITION BY metric ORDER BY timestamp) AS grp
    FROM f)
SELECT metric, min(timestamp) AS start_ts, max(timestamp) AS end_ts, count(*) AS rows,
       max(abs(z_score)) AS max_abs_z, min(store_count) AS min_count, max(store_count) AS max_count
FROM g GROUP BY metric, grp
