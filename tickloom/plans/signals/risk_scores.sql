WITH recent AS (
    SELECT symbol, arg_max(current_price, position) AS price, stddev_samp(current_price) AS volatility5
    FROM priced_ticks
    WHERE n >= 5 AND position > n - 5
    GROUP BY symbol
)
SELECT symbol, price AS current_price, volatility5, coalesce(score, 0) AS confidence,
    0.5 * least(volatility5 / price * 100 / 3, 1) + 0.5 * (1 - confidence / 100) AS risk,
    CASE WHEN risk < 1 / 3 THEN 'LOW' WHEN risk < 2 / 3 THEN 'MEDIUM' ELSE 'HIGH' END AS band
FROM recent LEFT JOIN current_scores USING (symbol)
