WITH sums AS (
    SELECT *,
        sum(greatest(current_price - previous_price, 0)) OVER last14 AS rises,
        sum(greatest(previous_price - current_price, 0)) OVER last14 AS falls
    FROM priced_ticks
    WINDOW last14 AS (PARTITION BY symbol ORDER BY position ROWS 13 PRECEDING)
)
SELECT tick_id, symbol, ts,
    CASE WHEN position <= 14 THEN NULL WHEN rises + falls = 0 THEN 50 ELSE 100 * rises / (rises + falls) END AS rsi_14
FROM sums
