SELECT symbol, ts, tick_id, current_price, open_price, high_price, low_price, volume,
    count(*) OVER instant AS copies,
    count(DISTINCT coalesce(current_price, 'NaN'::DOUBLE)) OVER instant > 1 AS conflicting
FROM clean_ticks
WINDOW instant AS (PARTITION BY symbol, ts)
QUALIFY tick_id = min(tick_id) OVER instant
