WITH calls AS (
  SELECT DISTINCT * FROM tool_spans
  WHERE tool_name IN ('analyze_anomaly', 'compare_periods') AND json_valid(input) AND json_type(input) = 'OBJECT'
), labelled AS (
  SELECT *, coalesce(input->>'$.label_a', 'Period A') AS la, coalesce(input->>'$.label_b', 'Period B') AS lb,
    CASE WHEN json_valid(output) THEN output ELSE '{}' END AS o FROM calls
), sides AS (
  SELECT trace_id, tool_name, started_at, input, 'window' AS side, input->>'$.date' AS d, NULL AS dow,
    input->>'$.hour' AS h1, input->>'$.hour' AS h2, o->>'$.context.total_points' AS logged
  FROM labelled WHERE tool_name = 'analyze_anomaly'
  UNION ALL
  SELECT trace_id, tool_name, started_at, input, 'a', input->>'$.period_a.date', input->>'$.period_a.day_of_week',
    input->>'$.period_a.hour_start', input->>'$.period_a.hour_end',
    CASE WHEN la <> lb THEN o->>('$."' || la || '".total_points') END
  FROM labelled WHERE tool_name = 'compare_periods'
  UNION ALL
  SELECT trace_id, tool_name, started_at, input, 'b', input->>'$.period_b.date', input->>'$.period_b.day_of_week',
    input->>'$.period_b.hour_start', input->>'$.period_b.hour_end',
    CASE WHEN la <> lb THEN o->>('$."' || lb || '".total_points') END
  FROM labelled WHERE tool_name = 'compare_periods'
), numbered AS (SELECT *, row_number() OVER () AS call FROM sides), figures AS (
  SELECT call, count(e.timestamp) AS total_points, count(*) FILTER (WHERE is_anomaly) AS anomaly_count,
    round(avg(store_count)) AS avg_count, min(store_count) AS min_count, max(store_count) AS max_count,
    round(stddev_samp(store_count)) AS std_dev
  FROM numbered LEFT JOIN enriched e ON e.metric = 'stores.visible.all'
    AND (coalesce(d, '') = '' OR strftime(e.date, '%Y-%m-%d') = d) AND (coalesce(dow, '') = '' OR e.day_of_week = dow)
    AND (coalesce(h1, '') = '' OR e.hour >= h1::INT) AND (coalesce(h2, '') = '' OR e.hour <= h2::INT)
  GROUP BY call)
SELECT trace_id, tool_name, started_at, input, side, total_points, anomaly_count, avg_count, min_count, max_count, std_dev,
  logged::BIGINT AS logged_points, logged::BIGINT = total_points AS agrees
FROM numbered JOIN figures USING (call)
