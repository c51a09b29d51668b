WITH margins AS (
    SELECT symbol, ts, run_id, 1.96 * sqrt(if(isfinite(test_mse) AND test_mse >= 0, test_mse, NULL)) AS margin
    FROM live_runs
)
SELECT prediction_id, f.symbol, run_id, predicted_price,
    predicted_price - margin AS lower_price,
    predicted_price + margin AS upper_price,
    actual_price BETWEEN lower_price AND upper_price AS covered
FROM usable_forecasts f ASOF LEFT JOIN margins m ON m.symbol = f.symbol AND m.ts <= f.ts
