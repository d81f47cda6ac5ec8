SELECT metric, timestamp, store_count, pct_change FROM enriched
