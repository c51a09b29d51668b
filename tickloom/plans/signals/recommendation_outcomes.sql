WITH resolved AS (
    SELECT f.symbol, actual_price, outcome,
        (predicted_price - actual_price) / actual_price * 100 AS pct_change,
        0.5 + 1.5 * (1 - coalesce(score, 0) / 100) AS threshold
    FROM usable_forecasts f
    ASOF LEFT JOIN metric_entries m ON m.symbol = f.symbol AND m.ts <= f.ts
    ASOF JOIN outcomes o ON o.symbol = f.symbol AND o.ts > f.ts
)
SELECT symbol,
    CASE WHEN pct_change > threshold THEN 'BUY' WHEN pct_change < -threshold THEN 'SELL' ELSE 'HOLD' END AS action,
    count(*) AS signals,
    count(*) FILTER (outcome > actual_price) AS rose,
    count(*) FILTER (outcome < actual_price) AS fell,
    count(*) FILTER (outcome = actual_price) AS flat,
    avg((outcome - actual_price) / actual_price * 100) AS avg_move_pct
FROM resolved
GROUP BY symbol, action
