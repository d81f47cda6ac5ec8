SELECT metric, timestamp, z_score, is_anomaly FROM enriched
