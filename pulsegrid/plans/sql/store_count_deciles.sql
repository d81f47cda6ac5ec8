SELECT metric, CAST(decile AS INTEGER) AS decile, count(*) AS rows, min(store_count) AS min_count,
       max(store_count) AS max_count, avg(store_count) AS mean_count
FROM (SELECT metric, store_count, ntile(10) OVER (PARTITION BY metric ORDER BY store_count) AS decile FROM observations)
GROUP BY ALL
