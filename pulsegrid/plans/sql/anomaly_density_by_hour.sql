SELECT metric, hour, count(*) FILTER (WHERE is_anomaly) AS anomaly_count, count(*) AS total_count,
       round(100.0 * count(*) FILTER (WHERE is_anomaly) / count(*) * 100) / 100 AS anomaly_pct
FROM enriched GROUP BY metric, hour
