WITH clean AS (
    SELECT metric_id, symbol, ts, samples,
        if(isfinite(COLUMNS('mse|r2|accuracy')), COLUMNS('mse|r2|accuracy'), NULL)
    FROM metrics_log
)
SELECT symbol, count(*) OVER (PARTITION BY symbol) AS entries, ts AS trained_at, mse, r2, prediction_accuracy, samples,
    score AS confidence,
    if(prediction_accuracy IS NULL, 'samples', 'accuracy') AS headline
FROM clean JOIN current_scores USING (symbol)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, metric_id DESC) = 1
