SELECT t.symbol, l.symbol IS NOT NULL AS listed, company_name,
    count(*) AS data_points, min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) FILTER (current_price > 0) AS priced_points,
    min(current_price) FILTER (current_price > 0) AS min_price,
    max(current_price) FILTER (current_price > 0) AS max_price,
    avg(volume) AS avg_volume
FROM clean_ticks t LEFT JOIN listings l ON l.symbol = t.symbol
GROUP BY ALL
