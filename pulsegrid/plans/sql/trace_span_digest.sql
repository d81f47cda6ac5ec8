SELECT trace_id, 'tool:' || tool_name AS span_name, input, substring(output, 1, 2000) AS output_2000,
       length(output) > 2000 AS truncated, CAST(round(latency_ms) AS BIGINT) AS latency_ms, started_at
FROM (SELECT DISTINCT * FROM tool_spans)
