SELECT *,
       CASE
           WHEN header IS NULL THEN 'bad_header'
           WHEN text = '' THEN 'blank'
           WHEN text = header_text THEN 'repeated_header'
           WHEN fields IS NULL THEN 'bad_quotes'
           WHEN len(fields) != len(header) THEN 'field_count'
           ELSE 'ok'
       END AS outcome
FROM @query(split_lines)
LEFT JOIN @query(usable_headers) USING (drop_id, file_name)
WHERE line_no != 1
