SELECT tick_id, symbol, ts, strftime(clock, '%Y-%m-%d %H:%M:%S') AS local_time,
    isodow(clock) <= 5 AND clock::TIME BETWEEN TIME '09:30:00' AND TIME '16:00:00' AS is_market_open,
    clock::DATE + CASE isodow(clock) WHEN 6 THEN 2 WHEN 7 THEN 1 ELSE 0 END AS trading_day
FROM (SELECT *, timezone('America/New_York', ts) AS clock FROM ticks)
