WITH additions AS (
    SELECT 'raw/' || lower(symbol) || '_stock_data.csv' AS path, count(*) AS new_lines FROM ticks GROUP BY ALL
)
SELECT a.path,
    CASE
        WHEN f.path IS NULL THEN 'created'
        WHEN coalesce(content, '') = '' THEN 'replaced'
        WHEN lines[1] = 'timestamp,symbol,current_price,open,high,low,volume' THEN 'appended'
        ELSE 'migrated'
    END AS action,
    coalesce(line_count, 0) AS old_lines,
    new_lines,
    old_lines + new_lines AS total_lines
FROM additions a LEFT JOIN text_files f ON f.path = a.path
