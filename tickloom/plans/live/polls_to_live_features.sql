WITH cleaned AS (
    SELECT * FROM polled_ticks
    WHERE symbol <> '' AND current_price > 0
    QUALIFY poll_id = min(poll_id) OVER (PARTITION BY symbol, ts)
),
on_time AS (
    SELECT * FROM cleaned QUALIFY ts = max(ts) OVER (PARTITION BY symbol ORDER BY poll_id)
)
SELECT poll_id AS tick_id, symbol, ts, current_price,
    current_price - lag(current_price) OVER arrival AS price_change,
    price_change / lag(current_price) OVER arrival * 100 AS price_change_pct,
    high_price - low_price AS high_low_diff,
    current_price - open_price AS close_open_diff,
    if(row_number() OVER arrival >= 5, avg(current_price) OVER (arrival ROWS 4 PRECEDING), NULL) AS ma5,
    if(row_number() OVER arrival >= 10, avg(current_price) OVER (arrival ROWS 9 PRECEDING), NULL) AS ma10,
    if(row_number() OVER arrival >= 5, stddev_samp(current_price) OVER (arrival ROWS 4 PRECEDING), NULL) AS volatility5,
    current_price - lag(current_price, 5) OVER arrival AS momentum
FROM on_time
WINDOW arrival AS (PARTITION BY symbol ORDER BY poll_id)
