SELECT metric, CAST(hour(timestamp) AS INTEGER) AS hour, count(*) AS n_rows,
       avg(store_count) AS mean_count, stddev_samp(store_count) AS std_count
FROM observations GROUP BY metric, hour(timestamp)
