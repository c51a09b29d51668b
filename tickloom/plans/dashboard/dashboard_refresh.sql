WITH quoted AS (
    SELECT symbol, count(*) AS points, max(ts) AS last_ts,
        last(current_price ORDER BY position) AS price,
        last(volume ORDER BY position) AS volume,
        coalesce(
            last(current_price ORDER BY position) FILTER (day < (SELECT max(day) FROM clean_ticks)),
            first(current_price ORDER BY position)
        ) AS prev_close
    FROM priced_ticks
    GROUP BY symbol
)
SELECT symbol, symbol || coalesce(' - ' || company_name, '') AS label, coalesce(points, 0) AS data_points,
    last_ts, price AS current_price, volume, prev_close,
    (price - prev_close) / prev_close * 100 AS change_pct,
    coalesce(score, 0) AS confidence
FROM listings LEFT JOIN quoted USING (symbol) LEFT JOIN current_scores USING (symbol)
