SELECT row_number() OVER (ORDER BY ts, symbol) AS row_id,
    symbol, ts, prev_close_price, open_price, high_price, low_price, current_price, volume, path, copies
FROM (
    SELECT *, count(*) OVER (PARTITION BY symbol, ts) AS copies
    FROM loaded_lines
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY modified_at DESC, path DESC, line_no DESC) = 1
)
