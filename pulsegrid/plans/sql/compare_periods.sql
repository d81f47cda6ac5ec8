WITH s AS (
    SELECT metric, count(*) AS total_points, round(avg(store_count)) AS avg_count, min(store_count) AS min_count,
           max(store_count) AS max_count, round(stddev_samp(store_count)) AS std_dev,
           count(*) FILTER (WHERE is_anomaly) AS anomaly_count,
           round(sum(round_even(daily_pct * 100, 0)) / count(daily_pct) / 10) / 10 AS avg_daily_pct
    FROM enriched GROUP BY metric)
SELECT metric, 'a' AS side, 'Period A' AS label, total_points, avg_count, min_count, max_count, std_dev,
       anomaly_count, avg_daily_pct FROM s
UNION ALL
SELECT metric, 'b', 'Period B', total_points, avg_count, min_count, max_count, std_dev,
       anomaly_count, avg_daily_pct FROM s
