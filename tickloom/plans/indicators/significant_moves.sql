SELECT tick_id, symbol, ts, previous_price, current_price,
    (current_price - previous_price) / previous_price * 100 AS change_pct,
    if(change_pct > 0, 'UP', 'DOWN') AS direction
FROM priced_ticks
WHERE abs(change_pct) > 0.5
