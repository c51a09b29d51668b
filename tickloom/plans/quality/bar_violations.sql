WITH checked AS (
    SELECT bar_id, symbol, ts,
        prev_close_price + open_price + high_price + low_price + current_price + volume IS NULL AS missing_value,
        low_price >= high_price AS low_not_below_high,
        high_price + low_price IS NOT NULL AND (open_price < low_price OR open_price > high_price)
            AS open_outside_range,
        high_price + low_price IS NOT NULL AND (current_price < low_price OR current_price > high_price)
            AS close_outside_range,
        current_price < 0.01 AS price_too_low,
        volume < 0 AS negative_volume,
        prev_close_price <> lag(current_price) OVER series AS prev_close_mismatch,
        isodow(day) > 5 AS weekend_bar,
        day = lag(day) OVER series AS repeated_day
    FROM clean_bars
    WINDOW series AS (PARTITION BY symbol ORDER BY ts, bar_id)
)
SELECT bar_id, rule, symbol, ts
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (bar_id, symbol, ts)) INTO NAME rule VALUE broken)
WHERE broken
