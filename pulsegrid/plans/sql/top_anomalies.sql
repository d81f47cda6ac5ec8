SELECT metric, rank, timestamp, store_count, z_score, daily_pct, hour, date, day_of_week
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY metric ORDER BY abs(z_score) DESC, timestamp) AS INTEGER) AS rank
      FROM enriched WHERE is_anomaly)
WHERE rank <= 500
