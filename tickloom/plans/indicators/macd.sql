SELECT tick_id, symbol, ts, ema12, ema26, ema12 - ema26 AS macd, signal, macd - signal AS histogram
FROM priced_ticks JOIN tick_averages USING (symbol, position)
