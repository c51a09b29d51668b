-- Ticks that are more than an hour late count here, as they do when the stream catches up in one batch.
SELECT symbol, to_timestamp(epoch_us(ts) // 300000000 * 300) AS window_start, count(*) AS ticks,
    arg_min(current_price, position) AS open_price,
    max(current_price) AS high_price,
    min(current_price) AS low_price,
    arg_max(current_price, position) AS close_price
FROM priced_ticks
GROUP BY symbol, window_start
HAVING window_start + INTERVAL 65 MINUTES <= (SELECT max(ts) FROM priced_ticks)
