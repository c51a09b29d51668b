SELECT tick_id, row_number() OVER (ORDER BY ts, tick_id) AS position, symbol, company_name, ts, current_price, volume
FROM clean_ticks LEFT JOIN listings USING (symbol)
WHERE lower(symbol) = 'xuqzev'
