WITH g AS (
    SELECT g.trace_id,
           sum(greatest(coalesce(g.input_tokens, 0) - coalesce(g.cache_read_tokens, 0), 0) * coalesce(p.input, 0)
               + coalesce(g.cache_write_tokens, 0) * coalesce(p.cache_write, 0)
               + coalesce(g.cache_read_tokens, 0) * coalesce(p.cache_read, 0)
               + coalesce(g.output_tokens, 0) * coalesce(p.output, 0))::DOUBLE / 1000000 AS cost
    FROM (SELECT DISTINCT * FROM generations) g LEFT JOIN model_prices p ON g.model = p.model
    GROUP BY g.trace_id),
o AS (
    SELECT *, started_at::DATE AS date, trim(regexp_replace(lower(message), '[\s\p{Z}]+', ' ', 'g')) AS question
    FROM traces QUALIFY row_number() OVER (PARTITION BY conv_id ORDER BY started_at, trace_id, message, status NULLS FIRST) = 1),
r AS (
    SELECT o.*, coalesce(g.cost, 0) AS cost, EXISTS (
        SELECT 1 FROM o p WHERE p.date = o.date AND p.question = o.question AND p.status = 'ok'
          AND (p.started_at < o.started_at OR p.started_at = o.started_at AND p.trace_id < o.trace_id)) AS repeated
    FROM o LEFT JOIN g USING (trace_id))
SELECT date, count(*) AS requests, count(*) FILTER (WHERE repeated) AS repeats, sum(cost) AS total_cost,
       coalesce(sum(cost) FILTER (WHERE repeated), 0) AS saved_cost
FROM r GROUP BY date
