SELECT symbol, to_timestamp((epoch_us(ts) // 60000000 - minutes_back) * 60) AS window_start,
    count(*) AS ticks, avg(current_price) AS mean_price, stddev_samp(current_price) AS std_price
FROM (SELECT *, unnest(range(5)) AS minutes_back FROM priced_ticks)
GROUP BY symbol, window_start
