WITH g AS (
    SELECT g.model, CAST(timezone('UTC', g.created_at) AS DATE) AS usage_date,
           coalesce(g.input_tokens, 0) AS i, coalesce(g.output_tokens, 0) AS o,
           coalesce(g.cache_write_tokens, 0) AS cw, coalesce(g.cache_read_tokens, 0) AS cr,
           (greatest(coalesce(g.input_tokens, 0) - coalesce(g.cache_read_tokens, 0), 0) * coalesce(p.input, 0)
             + coalesce(g.cache_write_tokens, 0) * coalesce(p.cache_write, 0)
             + coalesce(g.cache_read_tokens, 0) * coalesce(p.cache_read, 0)) AS ic,
           coalesce(g.output_tokens, 0) * coalesce(p.output, 0) AS oc,
           p.model IS NOT NULL AS priced
    FROM (SELECT DISTINCT * FROM generations) g LEFT JOIN model_prices p ON g.model = p.model)
SELECT model, usage_date, count(*) AS calls, sum(i)::BIGINT AS input_tokens, sum(o)::BIGINT AS output_tokens,
       sum(cw)::BIGINT AS cache_write_tokens, sum(cr)::BIGINT AS cache_read_tokens, sum(i + o)::BIGINT AS total_tokens,
       CAST(sum(ic) / 1000000 AS DOUBLE) AS input_cost, CAST(sum(oc) / 1000000 AS DOUBLE) AS output_cost,
       CAST((sum(ic) + sum(oc)) / 1000000 AS DOUBLE) AS total_cost, bool_or(priced) AS priced
FROM g GROUP BY model, usage_date
