WITH RECURSIVE steps AS (
    SELECT symbol, position, current_price AS ema12, current_price AS ema26, 0::DOUBLE AS signal
    FROM on_time_ticks WHERE position = 1
    UNION ALL
    SELECT t.symbol, t.position,
        s.ema12 + 2 / 13 * (t.current_price - s.ema12) AS fast,
        s.ema26 + 2 / 27 * (t.current_price - s.ema26) AS slow,
        s.signal + 2 / 10 * (fast - slow - s.signal)
    FROM steps s JOIN on_time_ticks t ON t.symbol = s.symbol AND t.position = s.position + 1
)
SELECT tick_id, symbol, ts, ema12 - ema26 AS macd, signal,
    CASE
        WHEN position <= 14 THEN NULL
        WHEN sum(abs(change)) OVER last14 = 0 THEN 50
        ELSE 100 * sum(greatest(change, 0)) OVER last14 / sum(abs(change)) OVER last14
    END AS rsi_14
FROM (SELECT *, current_price - previous_price AS change FROM on_time_ticks) JOIN steps USING (symbol, position)
WINDOW last14 AS (PARTITION BY symbol ORDER BY position ROWS 13 PRECEDING)
