SELECT tool_name, count(*) AS calls, sum(latency_ms) AS total_ms, avg(latency_ms) AS mean_ms,
       quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms, max(latency_ms) AS max_ms,
       count(*) FILTER (WHERE starts_with(output, '{"error"')) AS error_calls
FROM (SELECT DISTINCT * FROM tool_spans) GROUP BY tool_name
