SELECT path, line_no, reason, line FROM file_lines WHERE reason IS NOT NULL
