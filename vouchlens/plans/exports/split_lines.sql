-- Every line with its unquoted fields, which are null if the line is not well formed.
SELECT drop_id, file_name, line_no, text,
       if(
           regexp_full_match(text || ',', '(("([^"]|"")*"|[^,"]*),)+'),
           list_transform(
               regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
               lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
           ),
           NULL
       ) AS fields
FROM (
    SELECT *, if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS text
    FROM export_lines
)
