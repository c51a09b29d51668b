SELECT tick_id, symbol, position,
    CASE WHEN position > m THEN 'test' WHEN position > 4 * m // 5 THEN 'validation' ELSE 'train' END AS part
FROM (SELECT *, n - (n + 4) // 5 AS m FROM priced_ticks)
