SELECT symbol, day,
    arg_min(current_price, position) AS open_price,
    max(current_price) AS high_price,
    min(current_price) AS low_price,
    arg_max(current_price, position) AS close_price,
    sum(if(volume > 0, volume, 0)) AS volume,
    count(*) AS ticks,
    lag(close_price) OVER (PARTITION BY symbol ORDER BY day) AS prev_close_price
FROM priced_ticks
GROUP BY symbol, day
