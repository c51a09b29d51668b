SELECT tick_id, symbol, ts,
    count(*) OVER recent AS window_ticks,
    avg(current_price) OVER recent AS mean_5min,
    stddev_samp(current_price) OVER recent AS std_5min
FROM priced_ticks
WINDOW recent AS (PARTITION BY symbol ORDER BY epoch_us(ts) RANGE 300000000 PRECEDING)
