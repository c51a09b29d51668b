WITH counts AS (
    SELECT symbol, count(*) FILTER (NOT is_update) AS bars, count(*) FILTER (is_update) AS new_rows
    FROM pooled_bars
    GROUP BY symbol
)
SELECT symbol, bars, new_rows, coalesce(n, 0) AS samples,
    greatest(samples - (samples + 4) // 5 - 5, 0) AS train_sequences,
    greatest((samples + 4) // 5 - 5, 0) AS test_sequences,
    bars >= 30 AS can_train,
    can_train AND test_sequences >= 1 AS can_evaluate,
    can_train AND new_rows >= 5 AS can_update
FROM counts LEFT JOIN (SELECT DISTINCT symbol, n FROM bar_samples WHERE scope = 'history') USING (symbol)
