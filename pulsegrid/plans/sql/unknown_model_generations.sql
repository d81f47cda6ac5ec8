SELECT g.model, count(*) AS calls, sum(coalesce(input_tokens, 0))::BIGINT AS input_tokens,
       sum(coalesce(output_tokens, 0))::BIGINT AS output_tokens, min(created_at) AS first_seen, max(created_at) AS last_seen,
       (SELECT min(p.model) FROM model_prices p WHERE lower(p.model) = lower(g.model)) AS case_match
FROM (SELECT DISTINCT * FROM generations) g
WHERE g.model NOT IN (SELECT model FROM model_prices)
GROUP BY g.model
