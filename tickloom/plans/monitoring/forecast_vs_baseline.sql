SELECT f.symbol, count(*) AS predictions, count(outcome) AS resolved,
    avg((outcome - predicted_price) ^ 2) AS model_mse,
    avg((outcome - actual_price) ^ 2) AS baseline_mse,
    model_mse / nullif(baseline_mse, 0) AS mse_ratio
FROM usable_forecasts f ASOF LEFT JOIN outcomes o ON o.symbol = f.symbol AND o.ts > f.ts
GROUP BY f.symbol
