WITH t AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trace_id ORDER BY started_at DESC, conv_id DESC,
                                                message DESC, status DESC, iterations DESC, latency_ms DESC) AS k
                   FROM (SELECT DISTINCT * FROM traces)) WHERE k = 1),
g AS (SELECT trace_id, sum(latency_ms) AS model_ms FROM (SELECT DISTINCT * FROM generations) GROUP BY trace_id),
s AS (SELECT trace_id, sum(latency_ms) AS tool_ms FROM (SELECT DISTINCT * FROM tool_spans) GROUP BY trace_id)
SELECT t.trace_id, t.latency_ms AS wall_ms, coalesce(g.model_ms, 0.0) AS model_ms, coalesce(s.tool_ms, 0.0) AS tool_ms,
       t.latency_ms - coalesce(g.model_ms, 0.0) - coalesce(s.tool_ms, 0.0) AS other_ms
FROM t LEFT JOIN g USING (trace_id) LEFT JOIN s USING (trace_id)
