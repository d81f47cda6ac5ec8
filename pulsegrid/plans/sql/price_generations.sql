SELECT g.trace_id, g.iteration, g.model, g.created_at,
       coalesce(g.input_tokens, 0) AS input_tokens, coalesce(g.output_tokens, 0) AS output_tokens,
       coalesce(g.cache_write_tokens, 0) AS cache_write_tokens, coalesce(g.cache_read_tokens, 0) AS cache_read_tokens,
       coalesce(g.input_tokens, 0) + coalesce(g.output_tokens, 0) AS total_tokens,
       p.model IS NOT NULL AS priced,
       CAST((greatest(coalesce(g.input_tokens, 0) - coalesce(g.cache_read_tokens, 0), 0) * coalesce(p.input, 0)
             + coalesce(g.cache_write_tokens, 0) * coalesce(p.cache_write, 0)
             + coalesce(g.cache_read_tokens, 0) * coalesce(p.cache_read, 0)) / 1000000 AS DOUBLE) AS input_cost,
       CAST(coalesce(g.output_tokens, 0) * coalesce(p.output, 0) / 1000000 AS DOUBLE) AS output_cost,
       CAST((greatest(coalesce(g.input_tokens, 0) - coalesce(g.cache_read_tokens, 0), 0) * coalesce(p.input, 0)
             + coalesce(g.cache_write_tokens, 0) * coalesce(p.cache_write, 0)
             + coalesce(g.cache_read_tokens, 0) * coalesce(p.cache_read, 0)
             + coalesce(g.output_tokens, 0) * coalesce(p.output, 0)) / 1000000 AS DOUBLE) AS total_cost
FROM (SELECT DISTINCT * FROM generations) g LEFT JOIN model_prices p ON g.model = p.model
