SELECT metric, timestamp, store_count, date, hour, day_of_week, daily_pct, is_anomaly FROM enriched
