SELECT tick_id, symbol, ts,
    p - lag(p) OVER series AS price_change,
    price_change / nullif(lag(p) OVER series, 0) * 100 AS price_change_pct,
    high_price - low_price AS high_low_diff,
    p - open_price AS close_open_diff,
    if(count(p) OVER last5 = 5, avg(p) OVER last5, NULL) AS ma5,
    if(count(p) OVER last10 = 10, avg(p) OVER last10, NULL) AS ma10,
    if(count(p) OVER last5 = 5, stddev_samp(p) OVER last5, NULL) AS volatility5,
    p - lag(p, 5) OVER series AS momentum,
    (isodow(day) - 1)::INT AS day_of_week
FROM (SELECT *, current_price AS p FROM clean_ticks)
WINDOW series AS (PARTITION BY symbol ORDER BY ts, tick_id),
    last5 AS (PARTITION BY symbol ORDER BY ts, tick_id ROWS 4 PRECEDING),
    last10 AS (PARTITION BY symbol ORDER BY ts, tick_id ROWS 9 PRECEDING)
