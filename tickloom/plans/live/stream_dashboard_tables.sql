WITH prices AS (
    SELECT symbol, ts AS price_ts, current_price FROM priced_ticks WHERE position = n
),
forecasts AS (
    SELECT symbol, ts AS prediction_ts, predicted_price
    FROM prediction_log
    WHERE isfinite(predicted_price)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, prediction_id DESC) = 1
),
metrics AS (
    SELECT symbol, ts AS metrics_ts, if(isfinite(COLUMNS('mse|r2|accuracy')), COLUMNS('mse|r2|accuracy'), NULL)
    FROM metrics_log
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, metric_id DESC) = 1
)
SELECT * FROM prices FULL JOIN forecasts USING (symbol) FULL JOIN metrics USING (symbol)
