SELECT path, symbol, line_count AS data_lines,
    (sum(line_count) OVER (PARTITION BY symbol))::BIGINT AS symbol_lines,
    if(symbol_lines >= 5, 'processed', 'waiting') AS status
FROM price_files ANTI JOIN processed_files USING (path)
