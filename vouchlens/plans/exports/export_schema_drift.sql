WITH agreed(file_name, expected) AS @query(agreed_columns),
sizes AS (
    SELECT drop_id, file_name, count(*) FILTER (line_no != 1) AS n FROM export_lines GROUP BY ALL
)
SELECT drop_id, file_name,
       CASE
           WHEN n IS NULL THEN 'absent'
           WHEN header IS NULL THEN 'bad_header'
           WHEN n = 0 THEN 'header_only'
           ELSE 'present'
       END AS state,
       coalesce(n, 0) AS data_lines,
       array_to_string(list_sort(list_filter(
           if(header IS NULL, NULL, expected), lambda name: NOT list_contains(header, name)
       )), ',') AS missing_columns,
       array_to_string(list_sort(list_filter(
           header, lambda name: NOT list_contains(expected, name)
       )), ',') AS extra_columns
FROM (SELECT DISTINCT drop_id FROM export_lines)
JOIN agreed ON true
LEFT JOIN sizes USING (drop_id, file_name)
LEFT JOIN @query(usable_headers) USING (drop_id, file_name)
