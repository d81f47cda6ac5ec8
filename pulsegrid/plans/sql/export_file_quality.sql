WITH files AS (SELECT file_path, content, count(*) AS copies, string_split(content, chr(10)) AS lines FROM metric_exports GROUP BY ALL),
x AS (
  SELECT *, string_split(trim(lines[1], E' \t\r\f\v'), ',') AS labels,
    CASE WHEN len(lines) > 1 THEN string_split(trim(lines[2], E' \t\r\f\v'), ',') ELSE [] END AS vals FROM files),
sized AS (SELECT *, greatest(len(labels) - 4, 0)::INTEGER AS label_cells, greatest(len(vals) - 4, 0)::INTEGER AS value_cells FROM x),
cells AS (SELECT file_path, content, unnest(range(least(label_cells, value_cells))) AS i, labels, vals FROM sized),
parts AS (SELECT file_path, content, string_split(trim(labels[i + 5]), ' ') AS p, trim(vals[i + 5]) AS v FROM cells),
typed AS (
  SELECT file_path, content, v SIMILAR TO '[+-]?[0-9]+(_[0-9]+)*' AS counts,
    CASE WHEN p[6] SIMILAR TO 'GMT[+-][0-9]{4}.*' THEN try_strptime(array_to_string(p[2:5], ' '), '%b %d %Y %H:%M:%S') END AS ts
  FROM parts),
per_file AS (
  SELECT file_path, content, count(ts) FILTER (WHERE counts) AS kept, count(*) - count(ts) AS bad_label, count(ts) FILTER (WHERE NOT counts) AS bad_value,
    min(ts) FILTER (WHERE counts) AS first_ts, max(ts) FILTER (WHERE counts) AS last_ts FROM typed GROUP BY ALL)
SELECT s.file_path, sha256(s.content) AS content_sha256, vals[2] AS metric, label_cells, value_cells, least(label_cells, value_cells) AS paired,
  coalesce(kept, 0)::INTEGER AS kept, coalesce(bad_label, 0)::INTEGER AS bad_label, coalesce(bad_value, 0)::INTEGER AS bad_value, first_ts, last_ts, copies,
  len(list_filter(lines[3:], lambda n: trim(n, E' \t\r\f\v') <> ''))::INTEGER AS extra_lines
FROM sized s LEFT JOIN per_file p ON p.file_path = s.file_path AND p.content = s.content
