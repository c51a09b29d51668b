WITH models AS (
    SELECT symbol, position // 30 AS model_version,
        if(min(previous_price) OVER so_far = max(previous_price) OVER so_far,
            0, regr_slope(current_price, previous_price) OVER so_far) AS slope,
        avg(current_price) OVER so_far - slope * avg(previous_price) OVER so_far AS intercept
    FROM priced_ticks
    WHERE position > 1
    WINDOW so_far AS (PARTITION BY symbol ORDER BY position)
    QUALIFY position % 30 = 0
)
SELECT tick_id, t.symbol, model_version, current_price AS actual_price,
    intercept + slope * previous_price AS predicted_price
FROM priced_ticks t JOIN models m ON m.symbol = t.symbol AND m.model_version = (t.position - 1) // 30
