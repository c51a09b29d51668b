WITH pairs AS (
    SELECT symbol, ts, bar_id, current_price AS y,
        lag(current_price) OVER (PARTITION BY symbol ORDER BY ts, bar_id) AS x
    FROM clean_bars
    WHERE current_price > 0
    QUALIFY x IS NOT NULL
),
lines AS (
    SELECT symbol, if(min(x) = max(x), 0, regr_slope(y, x)) AS slope, avg(y) - slope * avg(x) AS intercept
    FROM pairs
    GROUP BY symbol
    HAVING count(*) >= 29
)
SELECT symbol, count(*) AS pairs, slope, intercept, avg((y - intercept - slope * x) ^ 2) AS mse,
    intercept + slope * last(y ORDER BY ts, bar_id) AS next_price
FROM pairs JOIN lines USING (symbol)
GROUP BY symbol, slope, intercept
