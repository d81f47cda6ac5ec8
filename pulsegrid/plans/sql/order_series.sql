SELECT metric, timestamp,
       row_number() OVER (PARTITION BY metric ORDER BY timestamp) AS rn,
       (count(*) OVER (PARTITION BY metric ORDER BY CAST(timestamp AS DATE)
                       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        - count(*) OVER (PARTITION BY metric, CAST(timestamp AS DATE))) AS day_offset
FROM observations
