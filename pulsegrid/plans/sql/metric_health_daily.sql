WITH k AS (
    SELECT metric, date, count(*) AS points, count(*) FILTER (WHERE store_count = 0) AS zero_readings,
           count(*) FILTER (WHERE store_count < 0) AS negative_readings,
           count(*) FILTER (WHERE is_anomaly) AS anomalies
    FROM enriched GROUP BY metric, date),
c AS (
    SELECT metric, CAST(ts AS DATE) AS date, count(*) AS n
    FROM (SELECT metric, ts FROM readings WHERE store_count IS NOT NULL
          GROUP BY metric, ts HAVING count(DISTINCT store_count) >= 2)
    GROUP BY ALL),
z AS (SELECT metric, CAST(ts AS DATE) AS date, count(*) AS n FROM readings WHERE store_count IS NULL GROUP BY ALL)
SELECT metric, date, coalesce(k.points, 0) AS points, coalesce(k.points, 0) / 8640.0 * 100.0 AS coverage_pct,
       coalesce(k.zero_readings, 0) AS zero_readings, coalesce(k.negative_readings, 0) AS negative_readings,
       coalesce(k.anomalies, 0) AS anomalies, coalesce(c.n, 0) AS conflicting_timestamps, coalesce(z.n, 0) AS null_readings
FROM k LEFT JOIN c USING (metric, date) FULL JOIN z USING (metric, date)
