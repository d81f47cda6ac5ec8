SELECT metric, count(*) FILTER (WHERE is_anomaly) AS anomaly_count, count(*) AS total_points,
       round(count(*) FILTER (WHERE is_anomaly) / count(*) * 100 * 10) / 10 AS anomaly_rate_pct
FROM enriched GROUP BY metric
