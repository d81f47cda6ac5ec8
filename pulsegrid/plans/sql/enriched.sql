-- The enriched availability table over `observations`, with plain whole-metric windows.
SELECT metric, timestamp, store_count,
    CAST(timestamp AS DATE) AS date,
    CAST(hour(timestamp) AS INTEGER) AS hour,
    CAST(minute(timestamp) AS INTEGER) AS minute,
    dayname(timestamp) AS day_of_week,
    CAST(isodow(timestamp) - 1 AS INTEGER) AS day_num,
    CASE WHEN prev IS NULL THEN NULL
         WHEN prev = 0 THEN CASE WHEN store_count > 0 THEN 'inf'::DOUBLE
                                 WHEN store_count < 0 THEN '-inf'::DOUBLE END
         ELSE (store_count::DOUBLE / prev - 1) * 100 END AS pct_change,
    CAST(round_even(ra, 0) AS BIGINT) AS rolling_avg_30m,
    CASE WHEN peak = 0 THEN CASE WHEN store_count < 0 THEN '-inf'::DOUBLE END
         ELSE round_even(store_count::DOUBLE / peak * 100 * 100, 0) / 100 END AS daily_pct,
    z_score,
    coalesce(abs(z_score) > 2, false) AS is_anomaly
FROM (
    SELECT w.*,
        CASE WHEN b.s IS NULL OR b.s = 0 THEN NULL
             ELSE round_even((w.store_count - b.m) / b.s * 1000, 0) / 1000 END AS z_score
    FROM (
        SELECT metric, timestamp, store_count,
            lag(store_count) OVER (PARTITION BY metric ORDER BY timestamp) AS prev,
            avg(store_count) OVER (PARTITION BY metric ORDER BY timestamp
                                   ROWS BETWEEN 90 PRECEDING AND 89 FOLLOWING) AS ra,
            max(store_count) OVER (PARTITION BY metric, CAST(timestamp AS DATE)) AS peak
        FROM observations) w
    JOIN (
        SELECT metric, hour(timestamp) AS h, avg(store_count) AS m, stddev_samp(store_count) AS s
        FROM observations GROUP BY metric, hour(timestamp)) b
      ON w.metric = b.metric AND hour(w.timestamp) = b.h)
