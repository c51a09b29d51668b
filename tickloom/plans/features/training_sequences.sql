SELECT bar_id, symbol,
    if(position > n - (n + 4) // 5, 'test', 'train') AS part,
    list(features) OVER (PARTITION BY symbol, part ORDER BY position ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
        AS inputs,
    current_price AS target
FROM bar_samples
WHERE scope = 'history'
QUALIFY len(inputs) = 5
