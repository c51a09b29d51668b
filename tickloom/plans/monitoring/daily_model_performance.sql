WITH pairs AS (
    SELECT *,
        sign(actual_price - lag(actual_price) OVER series) = sign(predicted_price - lag(predicted_price) OVER series)
            AS agrees
    FROM usable_forecasts
    WINDOW series AS (PARTITION BY symbol, day ORDER BY ts, prediction_id)
)
SELECT symbol, day, count(*) AS predictions,
    avg((actual_price - predicted_price) ^ 2) AS mse,
    CASE
        WHEN predictions = 1 THEN NULL
        WHEN count(DISTINCT actual_price) = 1 THEN (mse = 0)::DOUBLE
        ELSE 1 - mse / var_pop(actual_price)
    END AS r2,
    avg(agrees::DOUBLE) AS direction_accuracy
FROM pairs
GROUP BY symbol, day
