SELECT 'generation_without_trace' AS kind, trace_id, count(*) AS rows
FROM (SELECT DISTINCT * FROM generations) WHERE trace_id NOT IN (SELECT trace_id FROM traces) GROUP BY trace_id
UNION ALL
SELECT 'span_without_trace', trace_id, count(*)
FROM (SELECT DISTINCT * FROM tool_spans) WHERE trace_id NOT IN (SELECT trace_id FROM traces) GROUP BY trace_id
UNION ALL
SELECT 'trace_without_generation', trace_id, count(*)
FROM (SELECT DISTINCT * FROM traces) WHERE iterations > 0 AND trace_id NOT IN (SELECT trace_id FROM generations)
GROUP BY trace_id
