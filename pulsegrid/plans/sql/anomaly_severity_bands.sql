WITH d AS (SELECT metric, hour, count(*) FILTER (WHERE is_anomaly) AS anomaly_count FROM enriched GROUP BY ALL),
r AS (SELECT *, max(anomaly_count) OVER (PARTITION BY metric) AS max_count FROM d)
SELECT metric, hour, anomaly_count, max_count,
       CASE WHEN max_count = 0 THEN NULL ELSE anomaly_count / max_count END AS ratio,
       CAST(CASE WHEN max_count = 0 THEN 0
            WHEN anomaly_count / max_count > 0.7 THEN 4 WHEN anomaly_count / max_count > 0.45 THEN 3
            WHEN anomaly_count / max_count > 0.25 THEN 2 WHEN anomaly_count / max_count > 0.1 THEN 1
            ELSE 0 END AS INTEGER) AS band
FROM r
