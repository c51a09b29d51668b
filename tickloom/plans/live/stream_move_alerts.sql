SELECT tick_id, symbol, company_name, ts, previous_price, current_price,
    (current_price - previous_price) / previous_price * 100 AS change_pct
FROM on_time_ticks LEFT JOIN listings USING (symbol)
WHERE abs(change_pct) > 0.5
