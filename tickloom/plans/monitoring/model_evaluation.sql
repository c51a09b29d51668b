WITH split AS (
    SELECT *, count(*) OVER (PARTITION BY symbol) AS samples,
        row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, prediction_id DESC) <= (samples + 4) // 5 AS is_test
    FROM usable_forecasts
),
pairs AS (
    SELECT *,
        sign(actual_price - lag(actual_price) OVER series) = sign(predicted_price - lag(predicted_price) OVER series)
            AS agrees
    FROM split
    WHERE samples >= 30
    WINDOW series AS (PARTITION BY symbol, is_test ORDER BY ts, prediction_id)
),
parts AS (
    SELECT symbol, samples, is_test,
        avg((actual_price - predicted_price) ^ 2) AS mse,
        if(count(DISTINCT actual_price) = 1, (mse = 0)::DOUBLE, 1 - mse / var_pop(actual_price)) AS r2,
        avg(agrees::DOUBLE) AS accuracy
    FROM pairs
    GROUP BY symbol, samples, is_test
)
SELECT symbol, samples, train.mse AS train_mse, test.mse AS test_mse, train.r2 AS train_r2, test.r2 AS test_r2,
    train.accuracy AS train_direction_accuracy, test.accuracy AS test_direction_accuracy
FROM parts train JOIN parts test USING (symbol, samples)
WHERE test.is_test AND NOT train.is_test
