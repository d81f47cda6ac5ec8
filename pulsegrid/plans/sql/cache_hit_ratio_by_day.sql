SELECT model, CAST(timezone('UTC', created_at) AS DATE) AS usage_date, count(*) AS calls,
       sum(coalesce(input_tokens, 0))::BIGINT AS input_tokens, sum(coalesce(cache_read_tokens, 0))::BIGINT AS cache_read_tokens,
       sum(coalesce(cache_write_tokens, 0))::BIGINT AS cache_write_tokens,
       CASE WHEN sum(coalesce(input_tokens, 0)) = 0 THEN NULL
            ELSE sum(coalesce(cache_read_tokens, 0)) / sum(coalesce(input_tokens, 0)) END::DOUBLE AS hit_ratio,
       count(*) FILTER (WHERE coalesce(cache_read_tokens, 0) > 0) AS calls_with_cache_read
FROM (SELECT DISTINCT * FROM generations) GROUP BY ALL
