SELECT metric, hour, round(avg(store_count)) AS avg_count, min(store_count) AS min_count,
       max(store_count) AS max_count,
       round(quantile_cont(store_count, 0.25)) AS p25, round(quantile_cont(store_count, 0.75)) AS p75,
       round(stddev_samp(store_count)) AS std_dev
FROM enriched GROUP BY metric, hour
