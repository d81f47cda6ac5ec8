WITH c AS (
    SELECT metric, strftime(date, '%Y-%m-%d') AS date, day_of_week, hour, minute,
           round(sum(round_even(daily_pct * 100, 0)) / count(daily_pct) / 10) / 10 AS avg_daily_pct
    FROM enriched GROUP BY metric, date, day_of_week, hour, minute)
SELECT metric, CAST(hour * 60 + minute AS INTEGER) AS m, printf('%02d:%02d', hour, minute) AS t, date, day_of_week,
       avg_daily_pct,
       CAST(row_number() OVER (PARTITION BY metric, hour * 60 + minute ORDER BY avg_daily_pct DESC, date) AS INTEGER) AS rank
FROM c WHERE avg_daily_pct IS NOT NULL
