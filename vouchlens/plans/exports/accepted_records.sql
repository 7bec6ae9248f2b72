-- Accepted lines as a map `f` from header name to text.
SELECT drop_id, file_name, line_no, header,
       map(header, list_transform(
           fields, lambda field: if(field IN ('', 'null', 'NULL', 'NA', 'N/A', 'NaN'), NULL, field)
       )) AS f
FROM @query(checked_lines)
WHERE outcome = 'ok'
