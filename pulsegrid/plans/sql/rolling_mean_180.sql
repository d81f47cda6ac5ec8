SELECT metric, timestamp, rolling_avg_30m FROM enriched
