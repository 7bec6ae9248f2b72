SELECT drop_id, file_name, count(outcome) AS data_lines,
       count(*) FILTER (outcome = 'ok') AS accepted, data_lines - accepted AS quarantined
FROM (SELECT DISTINCT drop_id, file_name FROM export_lines)
LEFT JOIN @query(validate_export_lines) USING (drop_id, file_name)
GROUP BY 1, 2
