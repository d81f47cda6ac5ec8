WITH t AS (SELECT timestamp AS total_ts, store_count AS total_count FROM observations WHERE metric = 'stores.visible.all'),
o AS (SELECT metric, timestamp, store_count FROM observations WHERE metric <> 'stores.visible.all'),
m AS (
    SELECT o.metric, o.timestamp, o.store_count, max(t.total_ts) AS total_ts
    FROM o LEFT JOIN t ON t.total_ts <= o.timestamp AND t.total_ts >= o.timestamp - INTERVAL 60 SECOND
    GROUP BY ALL)
SELECT m.metric, m.timestamp, m.store_count, m.total_ts, t.total_count,
       CASE WHEN t.total_count IS NULL OR t.total_count = 0 THEN NULL
            ELSE m.store_count / t.total_count * 100 END AS share_pct
FROM m LEFT JOIN t USING (total_ts)
