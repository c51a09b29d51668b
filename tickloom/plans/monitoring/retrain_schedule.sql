WITH RECURSIVE trainings AS (
    SELECT symbol, 1::BIGINT AS training_no, tick_id, ts, position, 30::BIGINT AS new_points, 'initial' AS reason
    FROM priced_ticks
    WHERE position = 30
    UNION ALL
    SELECT t.symbol, training_no + 1, t.tick_id, t.ts, t.position, t.position - last.position AS waiting,
        if(waiting = 30, 'new_data', 'age')
    FROM trainings last JOIN priced_ticks t ON t.symbol = last.symbol
    WHERE waiting = 30 OR waiting BETWEEN 5 AND 29 AND t.ts >= last.ts + INTERVAL 120 MINUTES
    QUALIFY row_number() OVER (PARTITION BY t.symbol ORDER BY t.position) = 1
)
SELECT * EXCLUDE (position) FROM trainings
