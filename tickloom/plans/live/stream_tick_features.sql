SELECT tick_id, symbol, ts,
    current_price - previous_price AS price_change,
    price_change / previous_price * 100 AS price_change_pct,
    if(position >= 5, avg(current_price) OVER (arrival ROWS 4 PRECEDING), NULL) AS ma5,
    if(position >= 10, avg(current_price) OVER (arrival ROWS 9 PRECEDING), NULL) AS ma10,
    if(position >= 5, stddev_samp(current_price) OVER (arrival ROWS 4 PRECEDING), NULL) AS volatility5,
    current_price - lag(current_price, 5) OVER arrival AS momentum
FROM on_time_ticks
WINDOW arrival AS (PARTITION BY symbol ORDER BY position)
