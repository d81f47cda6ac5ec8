WITH c AS (
  SELECT metric, strftime(date, '%Y-%m-%d') AS date, day_of_week, hour, minute,
         round(sum(round_even(daily_pct * 100, 0)) / count(daily_pct) / 10) / 10 AS pct
  FROM enriched GROUP BY ALL HAVING pct IS NOT NULL),
u AS (
  SELECT a.metric, a.date, a.day_of_week, a.hour, a.minute, any_value(a.pct) AS pct, median(b.pct) AS usual
  FROM c a LEFT JOIN c b ON a.metric = b.metric AND a.hour = b.hour AND a.minute = b.minute AND a.date <> b.date
  GROUP BY ALL)
SELECT metric, date, day_of_week, count(usual) AS minutes, avg(abs(pct - usual)) AS distance FROM u GROUP BY ALL
