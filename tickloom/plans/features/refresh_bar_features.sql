SELECT symbol, day, current_price,
    p - lag(p) OVER series AS price_change,
    p - lag(p, 5) OVER series AS momentum,
    if(count(p) OVER last5 = 5, avg(p) OVER last5, NULL) AS ma5,
    if(count(p) OVER last10 = 10, avg(p) OVER last10, NULL) AS ma10,
    if(count(p) OVER last5 = 5, stddev_samp(p) OVER last5, NULL) AS volatility5
FROM (SELECT *, current_price AS p FROM winning_bars)
WINDOW series AS (PARTITION BY symbol ORDER BY day),
    last5 AS (PARTITION BY symbol ORDER BY day ROWS 4 PRECEDING),
    last10 AS (PARTITION BY symbol ORDER BY day ROWS 9 PRECEDING)
