WITH marked AS (
    SELECT *, ts > (SELECT max(ts) FROM ticks) - INTERVAL 24 HOURS AS is_recent FROM clean_ticks
)
SELECT tick_id, symbol, ts, current_price, high_price, low_price, volume,
    NOT bool_or(is_recent) OVER (PARTITION BY symbol) AS is_fallback
FROM marked
QUALIFY is_recent OR is_fallback AND row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, tick_id DESC) <= 30
