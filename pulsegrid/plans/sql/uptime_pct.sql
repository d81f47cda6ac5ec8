SELECT metric, count(*) AS window_rows, count(*) FILTER (WHERE daily_pct > 50) AS up_rows,
       (round(1000.0 * count(*) FILTER (WHERE daily_pct > 50) / count(*)) / 10)::DOUBLE AS uptime_pct
FROM enriched WHERE hour BETWEEN 8 AND 22 GROUP BY metric
