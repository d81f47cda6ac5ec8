WITH l AS (SELECT metric, max(timestamp) AS last_ts, arg_max(store_count, timestamp) AS last_count
           FROM observations GROUP BY metric)
SELECT l.metric, l.last_ts, l.last_count,
       CAST(epoch((SELECT max(last_ts) FROM l)) - epoch(l.last_ts) AS BIGINT) AS behind_s,
       (SELECT count(*) FROM observations o
        WHERE o.metric = l.metric AND o.timestamp > l.last_ts - INTERVAL 1 HOUR) AS last_hour_readings
FROM l
