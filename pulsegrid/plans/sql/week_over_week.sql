WITH h AS (SELECT metric, date, hour, avg(store_count) AS avg_count FROM enriched GROUP BY ALL)
SELECT a.metric, a.date, a.hour, a.avg_count, CAST(a.date - INTERVAL 7 DAY AS DATE) AS prev_date,
       b.avg_count AS prev_avg_count,
       CASE WHEN b.avg_count IS NULL OR b.avg_count = 0 THEN NULL
            ELSE (a.avg_count / b.avg_count - 1) * 100 END AS change_pct
FROM h a LEFT JOIN h b ON a.metric = b.metric AND a.hour = b.hour AND b.date = CAST(a.date - INTERVAL 7 DAY AS DATE)
