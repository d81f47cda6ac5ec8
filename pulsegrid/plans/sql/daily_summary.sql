SELECT metric, date, day_of_week, count(*) AS points, max(store_count) AS peak, min(store_count) AS trough,
       round(avg(store_count)) AS avg_count, count(*) FILTER (WHERE is_anomaly) AS anomalies,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       CASE WHEN count(*) FILTER (WHERE hour BETWEEN 8 AND 22) = 0 THEN NULL
            ELSE round(1000.0 * count(*) FILTER (WHERE hour BETWEEN 8 AND 22 AND daily_pct > 50)
                       / count(*) FILTER (WHERE hour BETWEEN 8 AND 22)) / 10 END::DOUBLE AS uptime_pct
FROM enriched GROUP BY metric, date, day_of_week
