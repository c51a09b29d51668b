SELECT path, line_no, symbol, header, line
FROM file_lines ANTI JOIN processed_files USING (path)
