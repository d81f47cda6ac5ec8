WITH hm AS (
    SELECT metric, day_num, hour, round(avg(store_count)) AS avg_count,
           round(sum(round_even(daily_pct * 100, 0)) / count(daily_pct) / 10) / 10 AS avg_daily_pct
    FROM enriched GROUP BY metric, day_num, hour),
grid AS (
    SELECT m.metric, CAST(d.d AS INTEGER) AS day_num, CAST(h.h AS INTEGER) AS hour
    FROM (SELECT DISTINCT metric FROM hm) m, range(7) d(d), range(24) h(h))
SELECT g.metric, g.day_num,
       ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][g.day_num + 1] AS day_of_week,
       g.hour, hm.avg_count, coalesce(hm.avg_daily_pct, 0.0) AS avg_daily_pct,
       CASE WHEN coalesce(hm.avg_daily_pct, 0.0) <= 0 THEN 0.0
            ELSE least(coalesce(hm.avg_daily_pct, 0.0) / 100, 1.0) END AS intensity
FROM grid g LEFT JOIN hm USING (metric, day_num, hour)
