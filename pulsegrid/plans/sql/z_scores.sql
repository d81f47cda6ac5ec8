SELECT metric, timestamp, store_count, hour, z_score FROM enriched
