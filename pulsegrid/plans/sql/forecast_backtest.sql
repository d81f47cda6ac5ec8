WITH o AS (SELECT metric, timestamp AS ts, store_count::DOUBLE AS v, timestamp::DATE AS day FROM observations),
c AS (SELECT max(day) - 6 AS cut FROM o),
x AS (
  SELECT metric, v, day - min(day) OVER (PARTITION BY metric) AS d, isodow(ts) * 144 + hour(ts) * 6 + minute(ts) // 10 AS slot
  FROM o, c WHERE day < cut),
centred AS (
  SELECT *, d - avg(d) OVER (PARTITION BY metric, slot) AS dd, v - avg(v) OVER (PARTITION BY metric, slot) AS dv FROM x),
trend AS (
  SELECT metric, coalesce(sum(dd * dv) / nullif(sum(dd * dd), 0), 0) AS slope, avg(v) AS mv, avg(d) AS md FROM centred GROUP BY metric),
slots AS (SELECT metric, slot, avg(v) AS sv, avg(d) AS sd FROM x GROUP BY ALL),
firsts AS (SELECT metric, min(day) AS first_day FROM o, c WHERE day < cut GROUP BY metric),
actual AS (
  SELECT metric, time_bucket(INTERVAL 10 MINUTE, ts) AS mark, avg(v) AS actual FROM o, c WHERE day >= cut GROUP BY ALL),
f AS (
  SELECT a.*, coalesce(sv - slope * sd, mv - slope * md) + slope * (mark::DATE - first_day) AS forecast
  FROM actual a LEFT JOIN trend t USING (metric) LEFT JOIN firsts USING (metric)
  LEFT JOIN slots s ON s.metric = a.metric AND s.slot = isodow(mark) * 144 + hour(mark) * 6 + minute(mark) // 10)
SELECT metric, count(forecast) AS marks, count(*) - count(forecast) AS no_forecast, avg(abs(forecast - actual)) AS mae,
  avg(forecast - actual) AS bias,
  CASE WHEN sum(actual) FILTER (WHERE forecast IS NOT NULL) > 0
    THEN 100 * sum(abs(forecast - actual)) / sum(actual) FILTER (WHERE forecast IS NOT NULL) END AS wape_pct
FROM f GROUP BY metric
