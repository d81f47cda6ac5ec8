SELECT metric, day_of_week, day_num, hour, round(avg(store_count)) AS avg_count,
       round(sum(round_even(daily_pct * 100, 0)) / count(daily_pct) / 10) / 10 AS avg_daily_pct
FROM enriched GROUP BY metric, day_of_week, day_num, hour
