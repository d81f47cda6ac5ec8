WITH s AS (
    SELECT metric, timestamp, store_count,
           lag(store_count) OVER w AS prev_v, lag(timestamp) OVER w AS prev_ts
    FROM observations WINDOW w AS (PARTITION BY metric ORDER BY timestamp)),
z AS (
    SELECT *, sum(CASE WHEN prev_v IS DISTINCT FROM 0 OR epoch(timestamp) - epoch(prev_ts) > 60 THEN 1 ELSE 0 END)
              OVER (PARTITION BY metric ORDER BY timestamp) AS grp
    FROM s WHERE store_count = 0)
SELECT metric, min(timestamp) AS start_ts, max(timestamp) AS end_ts, count(*) AS zero_rows,
       CAST(epoch(max(timestamp)) - epoch(min(timestamp)) + 10 AS BIGINT) AS duration_s
FROM z GROUP BY metric, grp
