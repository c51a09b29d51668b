SELECT symbol, to_timestamp(epoch_us(ts) // 300000000 * 300) AS window_start,
    count(*) AS ticks, avg(current_price) AS mean_price, stddev_samp(current_price) AS std_price,
    sum(current_price * volume) FILTER (volume > 0) / sum(volume) FILTER (volume > 0) AS vwap
FROM priced_ticks
GROUP BY symbol, window_start
