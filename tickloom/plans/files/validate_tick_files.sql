WITH main_files AS (
    SELECT *,
        [name FOR name IN ['timestamp', 'symbol', 'current_price', 'open', 'high', 'low', 'volume']
            IF NOT list_contains(names, name)] AS absent
    FROM price_files
    WHERE regexp_full_match(path, 'raw/[^/_]+_stock_data\.csv')
)
SELECT path, symbol,
    CASE
        WHEN content IS NULL THEN 'unreadable'
        WHEN content = '' THEN 'empty'
        WHEN len(absent) > 0 THEN 'missing_columns'
        ELSE 'ok'
    END AS status,
    if(status = 'missing_columns', array_to_string(absent, ','), NULL) AS missing,
    if(status = 'ok', line_count, 0) AS data_lines
FROM main_files
