SELECT count(*) AS row_count, CAST(13 AS INTEGER) AS column_count FROM enriched
