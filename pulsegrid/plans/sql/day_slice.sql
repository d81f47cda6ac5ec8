SELECT metric, timestamp, store_count, rolling_avg_30m, daily_pct, z_score, is_anomaly
FROM (SELECT *, row_number() OVER (PARTITION BY metric ORDER BY timestamp) AS rn FROM enriched)
WHERE rn % 12 = 0
