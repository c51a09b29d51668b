WITH marked AS (
    SELECT symbol, ts, ts > lag(ts) OVER (PARTITION BY symbol ORDER BY ts) + INTERVAL 10 MINUTES AS starts FROM ticks
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY symbol ORDER BY ts) AS session FROM marked
)
SELECT symbol, min(ts) AS session_start, max(ts) AS session_end, count(*) AS ticks
FROM numbered
GROUP BY symbol, session
