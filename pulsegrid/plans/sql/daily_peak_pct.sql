SELECT metric, timestamp,
       max(store_count) OVER (PARTITION BY metric, CAST(timestamp AS DATE)) AS day_peak,
       daily_pct
FROM enriched
