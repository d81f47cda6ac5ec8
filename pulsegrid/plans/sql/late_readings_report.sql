WITH r AS (
    SELECT *, count(*) OVER (PARTITION BY reading_id) AS copies,
           CAST(epoch(ingested_at) - (epoch(ts) + 18000) AS BIGINT) AS delay
    FROM readings)
SELECT metric, CAST(ts AS DATE) AS date, count(*) AS readings,
       count(*) FILTER (WHERE delay > 3600) AS late_1h, count(*) FILTER (WHERE delay > 86400) AS late_24h,
       max(delay) AS max_delay_s, count(*) FILTER (WHERE store_count IS NULL) AS null_counts,
       count(*) FILTER (WHERE copies > 1) AS redelivered
FROM r GROUP BY ALL
