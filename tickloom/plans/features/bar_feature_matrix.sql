SELECT bar_id, symbol, ts, prev_close_price, open_price, high_price, low_price, price_change, price_change_pct,
    high_low_diff, close_open_diff, ma5, ma10, volatility5, momentum, current_price
FROM bar_samples
WHERE scope = 'history'
