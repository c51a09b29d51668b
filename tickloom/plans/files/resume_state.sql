WITH newest AS (
    SELECT symbol, last(path ORDER BY modified_at, path) AS path FROM price_files GROUP BY symbol
),
usable AS (
    SELECT path, line_no, ts,
        numbers[coalesce(list_position(names, 'current_price'), list_position(names, 'close'))] AS price
    FROM file_lines
    WHERE reason IS NULL
)
SELECT symbol, path, count(line_no) AS usable_lines, max(ts) AS last_ts, last(price ORDER BY ts, line_no) AS last_price
FROM newest LEFT JOIN usable USING (path)
GROUP BY symbol, path
