WITH means AS (
    SELECT symbol, avg(COLUMNS('price')) FROM clean_bars GROUP BY symbol
),
deviations AS (
    SELECT symbol, if(count(DISTINCT COLUMNS('price')) = 1, 1, stddev_pop(COLUMNS('price')))
    FROM clean_bars
    GROUP BY symbol
)
SELECT update_id, u.symbol, m.symbol IS NOT NULL AS has_scaler,
    (u.prev_close_price - m.prev_close_price) / d.prev_close_price AS z_prev_close,
    (u.open_price - m.open_price) / d.open_price AS z_open,
    (u.high_price - m.high_price) / d.high_price AS z_high,
    (u.low_price - m.low_price) / d.low_price AS z_low
FROM clean_updates u
LEFT JOIN means m ON m.symbol = u.symbol
LEFT JOIN deviations d ON d.symbol = u.symbol
