SELECT metric, count(*) AS total_points, count(*) FILTER (WHERE is_anomaly) AS anomaly_count,
       round(avg(store_count)) AS avg_count, min(store_count) AS min_count, max(store_count) AS max_count,
       round(stddev_samp(store_count)) AS std_dev
FROM enriched GROUP BY metric
