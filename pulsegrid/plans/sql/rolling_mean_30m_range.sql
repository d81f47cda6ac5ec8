SELECT metric, timestamp,
       count(*) OVER w AS window_rows, avg(store_count) OVER w AS rolling_avg
FROM observations
WINDOW w AS (PARTITION BY metric ORDER BY timestamp
             RANGE BETWEEN INTERVAL 900 SECOND PRECEDING AND INTERVAL 899 SECOND FOLLOWING)
