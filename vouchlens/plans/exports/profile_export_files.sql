WITH cells AS (
    SELECT drop_id, file_name, unnest(map_keys(f)) AS name, unnest(map_values(f)) AS cell
    FROM @query(accepted_records)
), profiled AS (
    SELECT drop_id, file_name, name,
           CASE
               WHEN count(cell) = 0 THEN NULL
               WHEN count(@integer(cell)) = count(cell) THEN 'bigint'
               WHEN bool_and(regexp_full_match(cell, '-?\d+(\.\d+)?')) THEN 'double'
               WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
               WHEN count(@timestamp(cell)) = count(cell) THEN 'timestamp_ntz'
               ELSE 'string'
           END AS dtype,
           count(*) AS num_rows, count(*) - count(cell) AS nulls, count(DISTINCT cell) AS texts
    FROM cells GROUP BY ALL
)
SELECT drop_id, file_name, name AS "column",
       list_contains(coalesce(expected, []), name) AS expected, dtype,
       coalesce(num_rows, 0) AS num_rows, coalesce(nulls, 0) AS null_count,
       coalesce(texts, 0) AS distinct_count
FROM (SELECT DISTINCT drop_id, file_name FROM export_lines)
LEFT JOIN profiled USING (drop_id, file_name)
LEFT JOIN @query(agreed_columns) AS agreed(file_name, expected) USING (file_name)
