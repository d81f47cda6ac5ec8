SELECT metric,
       CASE WHEN hour IS NOT NULL THEN 'hour' WHEN date IS NOT NULL THEN 'day' ELSE 'metric' END AS level,
       date, hour, points, avg_count, anomalies, peak
FROM (
    SELECT metric, date, hour, count(*) AS points, avg(store_count) AS avg_count,
           count(*) FILTER (WHERE is_anomaly) AS anomalies, max(store_count) AS peak
    FROM enriched GROUP BY GROUPING SETS ((metric, date, hour), (metric, date), (metric)))
