WITH steps AS (
    SELECT *, current_price - previous_price AS price_change, if(volume > 0, volume, NULL) AS traded
    FROM priced_ticks JOIN tick_averages USING (symbol, position)
),
indicators AS (
    SELECT tick_id, symbol, price_change,
        sum(current_price * traded) OVER today / sum(traded) OVER today AS volume_weighted_price,
        avg(current_price) OVER recent AS rolling_mean_5min,
        stddev_samp(current_price) OVER recent AS rolling_std_5min,
        CASE
            WHEN position <= 14 THEN NULL
            WHEN sum(abs(price_change)) OVER last14 = 0 THEN 50
            ELSE 100 * sum(greatest(price_change, 0)) OVER last14 / sum(abs(price_change)) OVER last14
        END AS rsi_14,
        ema12 - ema26 AS macd,
        lead(current_price) OVER (PARTITION BY symbol ORDER BY position) AS next_price
    FROM steps
    WINDOW today AS (PARTITION BY symbol, day ORDER BY position),
        recent AS (PARTITION BY symbol ORDER BY epoch_us(ts) RANGE 300000000 PRECEDING),
        last14 AS (PARTITION BY symbol ORDER BY position ROWS 13 PRECEDING)
)
SELECT * FROM indicators WHERE COLUMNS(*) IS NOT NULL
