SELECT symbol, max(ts) AS last_ts, max(ts) FILTER (current_price <> previous_price) AS last_change_ts,
    CASE
        WHEN last_ts + INTERVAL 10 MINUTES < (SELECT max(ts) FROM priced_ticks) THEN 'silent'
        WHEN count(*) > 1 AND last_change_ts IS NULL THEN 'not_changing'
        ELSE 'updating'
    END AS status
FROM on_time_ticks
GROUP BY symbol
