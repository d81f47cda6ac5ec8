SELECT metric, max(store_count) AS peak, round(avg(store_count)) AS avg, min(store_count) AS min,
       count(*) FILTER (WHERE is_anomaly) AS anomaly_count, count(*) AS total_points,
       min(timestamp) AS date_start, max(timestamp) AS date_end, count(DISTINCT date) AS total_days,
       CASE WHEN count(*) FILTER (WHERE hour BETWEEN 8 AND 22) = 0 THEN NULL
            ELSE round(1000.0 * count(*) FILTER (WHERE hour BETWEEN 8 AND 22 AND daily_pct > 50)
                       / count(*) FILTER (WHERE hour BETWEEN 8 AND 22)) / 10 END::DOUBLE AS uptime_pct
FROM enriched GROUP BY metric
