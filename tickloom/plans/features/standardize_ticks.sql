WITH inputs AS (
    SELECT tick_id, symbol, current_price AS z_price, open_price AS z_open, high_price AS z_high,
        low_price AS z_low, volume AS z_volume
    FROM priced_ticks
)
SELECT tick_id, symbol,
    (COLUMNS('z_') - avg(COLUMNS('z_')) OVER own)
        / if(min(COLUMNS('z_')) OVER own = max(COLUMNS('z_')) OVER own, 1, stddev_pop(COLUMNS('z_')) OVER own)
FROM inputs
WINDOW own AS (PARTITION BY symbol)
