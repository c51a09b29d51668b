SELECT tick_id, symbol, ts,
    sum(traded) OVER so_far AS day_volume,
    sum(current_price * traded) OVER so_far / nullif(day_volume, 0) AS vwap,
    (current_price - vwap) / vwap * 100 AS gap_pct
FROM (SELECT *, if(volume > 0, volume, 0) AS traded FROM priced_ticks)
WINDOW so_far AS (PARTITION BY symbol, day ORDER BY position)
