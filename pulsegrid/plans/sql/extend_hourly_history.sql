WITH h AS (
  SELECT metric, hour_start, store_count FROM hourly_history WHERE store_count IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY metric, hour_start ORDER BY loaded_at DESC, store_count DESC) = 1
), r AS (
  SELECT metric, date_trunc('hour', timestamp) AS hour_start, round_even(sum(store_count) / count(*), 0)::BIGINT AS mean_count, count(*) AS readings
  FROM observations GROUP BY ALL)
SELECT metric, hour_start, coalesce(store_count, mean_count) AS store_count,
  CASE WHEN store_count IS NULL THEN 'readings' ELSE 'archive' END AS source, coalesce(readings, 0) AS readings
FROM h FULL JOIN r USING (metric, hour_start)
