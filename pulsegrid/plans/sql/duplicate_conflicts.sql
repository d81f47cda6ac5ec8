SELECT r.metric, r.ts AS timestamp, count(*) AS n_rows, count(DISTINCT r.store_count) AS n_values,
       min(r.store_count) AS min_count, max(r.store_count) AS max_count,
       any_value(o.store_count) AS kept_count
FROM readings r JOIN observations o ON o.metric = r.metric AND o.timestamp = r.ts
WHERE r.store_count IS NOT NULL
GROUP BY r.metric, r.ts
HAVING count(DISTINCT r.store_count) >= 2
