SELECT * EXCLUDE (list_position) FROM @query(priority_positions)
WHERE tier > 1 AND list_position > 46
