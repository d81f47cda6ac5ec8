WITH t AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trace_id ORDER BY started_at DESC, conv_id DESC,
                                                message DESC, status DESC, iterations DESC, latency_ms DESC) AS k
                   FROM (SELECT DISTINCT * FROM traces)) WHERE k = 1),
g AS (
    SELECT g.trace_id, count(*) AS generations,
           sum(coalesce(input_tokens, 0)) AS i, sum(coalesce(output_tokens, 0)) AS o,
           sum(coalesce(cache_write_tokens, 0)) AS cw, sum(coalesce(cache_read_tokens, 0)) AS cr,
           sum(greatest(coalesce(g.input_tokens, 0) - coalesce(g.cache_read_tokens, 0), 0) * coalesce(p.input, 0)
               + coalesce(g.cache_write_tokens, 0) * coalesce(p.cache_write, 0)
               + coalesce(g.cache_read_tokens, 0) * coalesce(p.cache_read, 0)
               + coalesce(g.output_tokens, 0) * coalesce(p.output, 0)) / 1000000 AS cost
    FROM (SELECT DISTINCT * FROM generations) g LEFT JOIN model_prices p ON g.model = p.model
    GROUP BY g.trace_id),
s AS (SELECT trace_id, count(*) AS tool_calls FROM (SELECT DISTINCT * FROM tool_spans) GROUP BY trace_id)
SELECT t.trace_id, t.conv_id, t.status, t.iterations, substring(t.message, 1, 500) AS message_500,
       CAST(round(t.latency_ms) AS BIGINT) AS latency_ms, coalesce(g.generations, 0) AS generations,
       coalesce(g.i, 0)::BIGINT AS input_tokens, coalesce(g.o, 0)::BIGINT AS output_tokens,
       coalesce(g.cw, 0)::BIGINT AS cache_write_tokens, coalesce(g.cr, 0)::BIGINT AS cache_read_tokens,
       (coalesce(g.i, 0) + coalesce(g.o, 0))::BIGINT AS total_tokens, coalesce(CAST(g.cost AS DOUBLE), 0.0) AS total_cost,
       coalesce(s.tool_calls, 0) AS tool_calls
FROM t LEFT JOIN g USING (trace_id) LEFT JOIN s USING (trace_id)
