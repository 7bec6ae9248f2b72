SELECT drop_id, file_name, text AS header_text, fields AS header
FROM @query(split_lines)
WHERE line_no = 1 AND text != '' AND list_unique(fields) = len(fields)
