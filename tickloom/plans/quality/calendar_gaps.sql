WITH days AS (
    SELECT DISTINCT symbol, day + CASE isodow(day) WHEN 6 THEN 2 WHEN 7 THEN 1 ELSE 0 END AS day FROM clean_bars
),
spans AS (
    SELECT symbol, day AS previous_day, lead(day) OVER (PARTITION BY symbol ORDER BY day) AS next_day FROM days
),
between_bars AS (
    SELECT *, previous_day + unnest(range(1, next_day - previous_day))::INT AS missing_day FROM spans
)
SELECT symbol, missing_day, previous_day, next_day, missing_day NOT IN (SELECT day FROM days) AS market_wide
FROM between_bars
WHERE isodow(missing_day) <= 5
