WITH o AS (SELECT metric, timestamp, store_count, CAST(isodow(timestamp) - 1 AS INTEGER) AS day_num,
                  CAST(hour(timestamp) AS INTEGER) AS hour FROM observations),
b AS (SELECT metric, day_num, hour, avg(store_count) AS mean_count, stddev_samp(store_count) AS std_count
      FROM o GROUP BY ALL)
SELECT metric, timestamp, day_num, hour, mean_count, std_count,
       CASE WHEN std_count IS NULL OR std_count = 0 THEN NULL
            ELSE round_even((store_count - mean_count) / std_count * 1000, 0) / 1000 END AS z_score,
       coalesce(abs(CASE WHEN std_count IS NULL OR std_count = 0 THEN NULL
            ELSE round_even((store_count - mean_count) / std_count * 1000, 0) / 1000 END) > 2, false) AS is_anomaly
FROM o JOIN b USING (metric, day_num, hour)
