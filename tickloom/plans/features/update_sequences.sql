WITH sequences AS (
    SELECT *, n - 5 AS total,
        list(features) OVER (PARTITION BY symbol ORDER BY position ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS inputs
    FROM bar_samples
    WHERE scope = 'pooled'
)
SELECT symbol, position - 5 AS sequence_no, ts,
    if(sequence_no > total - (total + 4) // 5, 'test', 'train') AS part,
    inputs, current_price AS target
FROM sequences
WHERE position > 5 AND total >= 5
