WITH live AS (
    SELECT run_id, count(*) AS n, avg((actual_price - predicted_price) ^ 2) AS live_mse
    FROM usable_forecasts f ASOF JOIN live_runs r ON r.symbol = f.symbol AND r.ts <= f.ts
    GROUP BY run_id
),
runs AS (
    SELECT run_id, symbol, if(isfinite(test_mse), test_mse, NULL) AS test_mse FROM training_log
)
SELECT run_id, symbol, test_mse, coalesce(n, 0) AS predictions, live_mse,
    if(test_mse > 0, live_mse / test_mse, NULL) AS degradation
FROM runs LEFT JOIN live USING (run_id)
