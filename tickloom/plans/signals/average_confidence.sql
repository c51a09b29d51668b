SELECT p.symbol, make_timestamp(epoch_us(p.ts))::DATE AS day,
    count(*) AS predictions,
    count(*) FILTER (m.rated) AS rated,
    avg(coalesce(score, 0) / 100) AS avg_confidence
FROM prediction_log p ASOF LEFT JOIN metric_entries m ON m.symbol = p.symbol AND m.ts <= p.ts
WHERE isfinite(predicted_price)
GROUP BY ALL
