SELECT prediction_id, p.symbol, p.ts, metric_id, m.ts AS metric_ts, coalesce(score, 0) / 100 AS confidence
FROM prediction_log p ASOF LEFT JOIN metric_entries m ON m.symbol = p.symbol AND m.ts <= p.ts
