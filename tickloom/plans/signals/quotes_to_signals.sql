WITH lines AS (
    SELECT symbol,
        regr_slope(current_price, previous_price) AS slope,
        regr_intercept(current_price, previous_price) AS intercept
    FROM priced_ticks
    WHERE n >= 30
    GROUP BY symbol
    HAVING count(DISTINCT previous_price) > 1
)
SELECT poll_id, symbol, ts, current_price, intercept + slope * current_price AS predicted_price,
    CASE
        WHEN predicted_price > current_price * 1.005 THEN 'BUY'
        WHEN predicted_price < current_price * 0.995 THEN 'SELL'
        ELSE 'HOLD'
    END AS action
FROM polled_ticks LEFT JOIN lines USING (symbol)
WHERE current_price > 0
