WITH categories AS (
    SELECT unnest(['completeness', 'range', 'bounds', 'continuity']) AS name
),
compared AS (
    SELECT *, lag(current_price) OVER (PARTITION BY symbol ORDER BY ts, bar_id) AS close_before FROM clean_bars
),
results (name, met) AS (
    SELECT 'completeness', prev_close_price + open_price + high_price + low_price + current_price + volume IS NOT NULL
    FROM compared
    UNION ALL SELECT 'range', low_price < high_price FROM compared
    UNION ALL SELECT 'range', open_price BETWEEN low_price AND high_price FROM compared
        WHERE low_price + high_price IS NOT NULL
    UNION ALL SELECT 'range', current_price BETWEEN low_price AND high_price FROM compared
        WHERE low_price + high_price IS NOT NULL
    UNION ALL SELECT 'bounds', current_price >= 0.01 FROM compared
    UNION ALL SELECT 'bounds', volume >= 0 FROM compared
    UNION ALL SELECT 'continuity', prev_close_price = close_before FROM compared
)
SELECT coalesce(name, 'overall') AS category,
    count(met) AS checks,
    count(*) FILTER (met) AS passed,
    count(*) FILTER (NOT met AND name = 'continuity') AS warnings,
    count(*) FILTER (NOT met AND name <> 'continuity') AS failed,
    failed = 0 AS ok
FROM categories LEFT JOIN results USING (name)
GROUP BY ROLLUP (name)
