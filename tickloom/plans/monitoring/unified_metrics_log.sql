WITH entries AS (
    SELECT 'service' AS source, metric_id AS entry_id, symbol, ts, samples, mse, r2, prediction_accuracy
    FROM metrics_log
    UNION ALL BY NAME
    SELECT 'trainer' AS source, run_id AS entry_id, symbol, ts, samples,
        test_mse AS mse, test_r2 AS r2, test_direction_accuracy AS prediction_accuracy,
        model_type, train_mse, train_r2, train_direction_accuracy, features, sequence_length, epochs
    FROM training_log
)
SELECT source, entry_id, symbol, ts, samples,
    if(isfinite(COLUMNS('^(mse|r2|prediction)')), COLUMNS('^(mse|r2|prediction)'), NULL),
    model_type,
    if(isfinite(COLUMNS('^train_')), COLUMNS('^train_'), NULL),
    features, sequence_length, epochs
FROM entries
