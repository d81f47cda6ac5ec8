SELECT metric, prev_ts, timestamp AS next_ts, gap_seconds, gap_seconds // 10 - 1 AS missing_steps
FROM (SELECT metric, timestamp, lag(timestamp) OVER (PARTITION BY metric ORDER BY timestamp) AS prev_ts,
             CAST(epoch(timestamp) - epoch(lag(timestamp) OVER (PARTITION BY metric ORDER BY timestamp)) AS BIGINT) AS gap_seconds
      FROM observations)
WHERE gap_seconds > 10
