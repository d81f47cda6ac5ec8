WITH x AS (
  SELECT file_path, string_split(trim(string_split(content, chr(10))[1], E' \t\r\f\v'), ',') AS labels,
    string_split(trim(string_split(content, chr(10))[2], E' \t\r\f\v'), ',') AS vals FROM metric_exports),
cells AS (
  SELECT file_path, vals[2] AS metric, unnest(range(greatest(least(len(labels), len(vals)) - 4, 0))) AS i, labels, vals FROM x),
parts AS (
  SELECT file_path, i::INTEGER AS position, metric, string_split(trim(labels[i + 5]), ' ') AS p, trim(vals[i + 5]) AS v FROM cells),
typed AS (
  SELECT file_path, position, metric,
    CASE WHEN p[6] SIMILAR TO 'GMT[+-][0-9]{4}.*' THEN try_strptime(array_to_string(p[2:5], ' '), '%b %d %Y %H:%M:%S') END AS timestamp,
    CASE WHEN v SIMILAR TO '[+-]?[0-9]+(_[0-9]+)*' THEN try_cast(replace(v, '_', '') AS BIGINT) END AS store_count
  FROM parts)
SELECT * FROM typed WHERE timestamp IS NOT NULL AND store_count IS NOT NULL
