SELECT symbol, day, ts, prev_close_price, open_price, high_price, low_price, current_price, volume,
    CASE WHEN NOT is_update THEN 'kept' WHEN in_history THEN 'updated' ELSE 'inserted' END AS change
FROM winning_bars
