SELECT prediction_id, symbol, ts, coalesce(score, 0) AS confidence,
    0.5 + 1.5 * (1 - confidence / 100) AS threshold,
    if(isfinite(predicted_price) AND isfinite(actual_price) AND actual_price > 0,
        (predicted_price - actual_price) / actual_price * 100, NULL) AS pct_change,
    CASE WHEN pct_change > threshold THEN 'BUY' WHEN pct_change < -threshold THEN 'SELL' ELSE 'HOLD' END AS action,
    if(action = 'HOLD', NULL, if(abs(pct_change) > 2 * threshold, 'STRONG', 'MODERATE')) AS strength,
    CASE
        WHEN pct_change IS NULL THEN 'HOLD - Insufficient data'
        WHEN action = 'HOLD'
            THEN printf('HOLD - Price expected to remain stable (%.2f%%, %.1f%% confidence)', pct_change, confidence)
        ELSE printf('%s - %s (%.2f%% %s predicted, %.1f%% confidence)',
            action, strength, abs(pct_change), if(action = 'BUY', 'upside', 'downside'), confidence)
    END AS recommendation
FROM prediction_log LEFT JOIN current_scores USING (symbol)
