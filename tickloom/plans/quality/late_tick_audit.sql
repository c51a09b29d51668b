WITH arrivals AS (
    SELECT symbol,
        max(ts) OVER (PARTITION BY symbol ORDER BY tick_id) > ts AS behind,
        max(epoch_us(ts)) OVER (ORDER BY tick_id) - epoch_us(ts) AS lag_us
    FROM ticks
)
SELECT symbol, count(*) AS ticks,
    count(*) FILTER (behind) AS out_of_order,
    count(*) FILTER (lag_us > 3600e6) AS over_one_hour,
    max(lag_us) / 1e6 AS max_lag_seconds
FROM arrivals
GROUP BY symbol
