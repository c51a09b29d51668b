WITH entries AS (
    SELECT symbol, ts, 'stored' AS kind FROM ticks
    UNION ALL
    SELECT symbol, ts, 'recovered' FROM topic_ticks ANTI JOIN ticks USING (symbol, ts)
    UNION ALL
    SELECT symbol, ts, 'known' FROM topic_ticks SEMI JOIN ticks USING (symbol, ts)
)
SELECT symbol,
    count(*) FILTER (kind = 'stored') AS stored_before,
    count(*) FILTER (kind = 'recovered') AS recovered,
    count(*) FILTER (kind = 'known') AS already_stored,
    stored_before + recovered AS stored_after,
    max(ts) AS last_ts
FROM entries
GROUP BY symbol
