SELECT metric, rank, timestamp, store_count, z_score, daily_pct, hour, minute, day_of_week, date
FROM (SELECT metric, timestamp, store_count, z_score, daily_pct, hour, minute, day_of_week,
             strftime(date, '%Y-%m-%d') AS date,
             CAST(row_number() OVER (PARTITION BY metric ORDER BY abs(z_score) DESC, timestamp) AS INTEGER) AS rank
      FROM enriched WHERE is_anomaly)
WHERE rank <= 20
