WITH advised AS (
    SELECT *, coalesce(score, 0) AS confidence,
        (predicted_price - actual_price) / actual_price * 100 AS pct_change,
        0.5 + 1.5 * (1 - confidence / 100) AS threshold
    FROM usable_forecasts LEFT JOIN current_scores USING (symbol) LEFT JOIN listings USING (symbol)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, prediction_id DESC) = 1
)
SELECT symbol, company_name, ts, actual_price, predicted_price, confidence, pct_change,
    CASE WHEN pct_change > threshold THEN 'BUY' WHEN pct_change < -threshold THEN 'SELL' ELSE 'HOLD' END AS action,
    if(action = 'HOLD', NULL, if(abs(pct_change) > 2 * threshold, 'STRONG', 'MODERATE')) AS strength,
    CASE action WHEN 'BUY' THEN 'green' WHEN 'SELL' THEN 'red' ELSE 'orange' END AS colour
FROM advised
