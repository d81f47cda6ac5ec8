-- One reading per (metric, ts): nulls dropped, first by file, position, id, value.
SELECT metric, ts AS timestamp, store_count, source_file, position, reading_id
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY metric, ts
        ORDER BY source_file, position, reading_id, store_count) AS pick
    FROM readings
    WHERE store_count IS NOT NULL)
WHERE pick = 1
