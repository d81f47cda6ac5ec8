SELECT metric, strftime(date, '%Y-%m-%d') AS date, day_of_week, hour, minute,
       round(avg(store_count)) AS avg_count,
       round(sum(round_even(daily_pct * 100, 0)) / count(daily_pct) / 10) / 10 AS avg_daily_pct
FROM enriched GROUP BY metric, date, day_of_week, hour, minute
