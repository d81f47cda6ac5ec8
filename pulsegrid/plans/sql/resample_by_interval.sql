SELECT metric, time_bucket(INTERVAL 60 SECOND, timestamp) AS bucket_start, count(*) AS points,
       avg(store_count) AS avg_count, min(store_count) AS min_count, max(store_count) AS max_count,
       arg_max(store_count, timestamp) AS last_count
FROM observations GROUP BY ALL
