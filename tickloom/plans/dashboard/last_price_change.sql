SELECT symbol, count(*) AS data_points, max(ts) AS last_ts, arg_max(current_price, position) AS last_price,
    max(ts) FILTER (current_price <> previous_price) AS last_change_ts,
    (epoch_us(last_ts) - epoch_us(last_change_ts)) / 60e6 AS minutes_since_change,
    CASE WHEN minutes_since_change < 60 THEN 'mins' WHEN minutes_since_change >= 60 THEN 'hours' END AS display_unit,
    data_points > 1 AND last_change_ts IS NULL AS not_changing
FROM priced_ticks
GROUP BY symbol
