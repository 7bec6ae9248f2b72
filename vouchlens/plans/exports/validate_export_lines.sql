SELECT drop_id, file_name, line_no, outcome,
       if(outcome IN ('ok', 'field_count'), len(fields), NULL)::INTEGER AS num_fields
FROM @query(checked_lines)
