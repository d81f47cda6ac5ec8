SELECT metric, hour, round(quantile_cont(store_count, 0.25)) AS band_bottom,
       round(quantile_cont(store_count, 0.75)) - round(quantile_cont(store_count, 0.25)) AS band_span,
       round(avg(store_count)) AS avg_count, min(store_count) AS min_count, max(store_count) AS max_count
FROM enriched GROUP BY metric, hour
