SELECT DISTINCT metric, CAST(timestamp AS DATE) AS date
FROM (SELECT *, row_number() OVER (PARTITION BY metric ORDER BY timestamp) AS rn FROM enriched)
WHERE rn % 12 = 0
