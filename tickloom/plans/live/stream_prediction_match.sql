SELECT tick_id, prediction_id, symbol, ts, current_price, predicted_price,
    predicted_price - current_price AS error,
    (predicted_price - current_price) / current_price * 100 AS error_pct
FROM priced_ticks JOIN prediction_log USING (symbol, ts)
WHERE isfinite(predicted_price) AND made_at BETWEEN ts AND ts + INTERVAL 1 HOUR
