WITH s AS (
    SELECT metric, timestamp, store_count,
           lag(store_count) OVER w AS prev_v, lag(timestamp) OVER w AS prev_ts
    FROM observations WINDOW w AS (PARTITION BY metric ORDER BY timestamp)),
z AS (
    SELECT *, sum(CASE WHEN prev_v IS DISTINCT FROM 0 OR epoch(timestamp) - epoch(prev_ts) > 60 THEN 1 ELSE 0 END)
              OVER (PARTITION BY metric ORDER BY timestamp) AS grp
    FROM s WHERE store_count = 0),
o AS (
    SELECT metric, min(timestamp) AS start_ts, CAST(epoch(max(timestamp)) - epoch(min(timestamp)) + 10 AS BIGINT) AS duration_s
    FROM z GROUP BY metric, grp),
t AS (
    SELECT trace_id, conv_id, status, epoch_us(started_at) AS a,
           epoch_us(started_at) + CASE WHEN latency_ms > 0 AND isfinite(latency_ms) THEN latency_ms * 1000 ELSE 0 END AS b
    FROM traces)
SELECT metric, start_ts, duration_s, count(DISTINCT trace_id) AS requests, count(DISTINCT conv_id) AS conversations,
       count(DISTINCT trace_id) FILTER (WHERE status = 'error') AS failed
FROM o LEFT JOIN t ON a < epoch_us(start_ts) + (18000 + duration_s) * 1000000 AND b >= epoch_us(start_ts) + 18000000000
GROUP BY ALL
