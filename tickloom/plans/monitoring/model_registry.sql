WITH runs AS (
    SELECT symbol, run_id, ts, model_type, if(isfinite(test_mse), test_mse, NULL) AS error FROM training_log
)
SELECT symbol, row_number() OVER versions AS version, run_id, model_type,
    ts AS valid_from, lead(ts) OVER versions AS valid_to, valid_to IS NULL AS is_current,
    error AS test_mse, error - lag(error) OVER versions AS mse_change,
    error IS NOT NULL
        AND row_number() OVER (PARTITION BY symbol ORDER BY error NULLS LAST, ts DESC, run_id DESC) = 1 AS is_best
FROM runs
WINDOW versions AS (PARTITION BY symbol ORDER BY ts, run_id)
