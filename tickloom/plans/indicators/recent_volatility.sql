WITH closes AS (
    SELECT * FROM clean_bars
    WHERE current_price > 0
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, bar_id DESC) <= 10
),
steps AS (
    SELECT *, lag(current_price) OVER (PARTITION BY symbol ORDER BY ts, bar_id) AS previous_price FROM closes
)
SELECT symbol, max(ts) AS last_ts, last(current_price ORDER BY ts, bar_id) AS last_price,
    stddev_pop((current_price - previous_price) / previous_price) AS return_std,
    least(greatest(0.8 * return_std, 0.005), 0.03) AS volatility
FROM steps
GROUP BY symbol
HAVING count(*) = 10
