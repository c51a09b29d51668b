SELECT symbol, count(*) OVER own AS data_points, ts AS last_ts,
    current_price, prev_close_price, open_price, high_price, low_price,
    current_price - prev_close_price AS daily_change,
    daily_change / nullif(prev_close_price, 0) * 100 AS daily_change_pct,
    (high_price - current_price) / nullif(high_price, 0) * 100 AS pct_from_high,
    (current_price - low_price) / nullif(low_price, 0) * 100 AS pct_from_low,
    count(current_price) OVER own >= 2 AND count(DISTINCT current_price) OVER own = 1 AS not_changing
FROM clean_bars
WINDOW own AS (PARTITION BY symbol)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, bar_id DESC) = 1
