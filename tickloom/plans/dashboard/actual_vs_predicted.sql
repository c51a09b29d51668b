SELECT symbol,
    (row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, tick_id DESC, prediction_id DESC))::INT AS recency,
    tick_id, ts, current_price, prediction_id,
    if(isfinite(predicted_price), predicted_price, NULL) AS predicted_price
FROM clean_ticks LEFT JOIN prediction_log USING (symbol, ts)
QUALIFY recency <= 10
