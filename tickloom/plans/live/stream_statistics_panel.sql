WITH last_ticks AS (
    SELECT * FROM on_time_ticks QUALIFY position = max(position) OVER (PARTITION BY symbol)
),
past AS (
    SELECT t.symbol,
        coalesce(arg_max(t.current_price, t.position) FILTER (t.day < l.day), arg_min(t.current_price, t.position))
            AS prev_close_price,
        max(t.ts) FILTER (t.current_price <> t.previous_price) AS last_change_ts
    FROM on_time_ticks t JOIN last_ticks l USING (symbol)
    GROUP BY t.symbol
),
counts AS (SELECT symbol, count(*) AS data_points FROM priced_ticks GROUP BY symbol),
market AS (SELECT timezone('America/New_York', max(ts)) AS clock FROM last_ticks)
SELECT symbol, data_points, ts AS last_ts, current_price, open_price, high_price, low_price, prev_close_price,
    current_price - prev_close_price AS daily_change,
    daily_change / prev_close_price * 100 AS daily_change_pct,
    (high_price - current_price) / nullif(high_price, 0) * 100 AS pct_from_high,
    (current_price - low_price) / nullif(low_price, 0) * 100 AS pct_from_low,
    (epoch_us(ts) - epoch_us(last_change_ts)) / 60e6 AS minutes_since_change,
    position > 1 AND last_change_ts IS NULL AS not_changing,
    (SELECT isodow(clock) <= 5 AND clock::TIME BETWEEN TIME '09:30:00' AND TIME '16:00:00' FROM market) AS is_market_open
FROM last_ticks JOIN past USING (symbol) JOIN counts USING (symbol)
