SELECT * EXCLUDE (list_position) FROM @query(priority_positions)
WHERE tier = 1 OR list_position <= 46
