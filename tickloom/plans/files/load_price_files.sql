SELECT * EXCLUDE (modified_at) FROM loaded_lines
