-- Table expressions that several statements use. "day" is always the UTC date.
WITH
clean_ticks AS (
    SELECT tick_id, symbol, ts,
        if(isfinite(COLUMNS('price|volume')), COLUMNS('price|volume'), NULL),
        make_timestamp(epoch_us(ts))::DATE AS day
    FROM ticks
),
priced_ticks AS (
    SELECT *,
        row_number() OVER series AS position,
        count(*) OVER (PARTITION BY symbol) AS n,
        lag(current_price) OVER series AS previous_price
    FROM clean_ticks
    WHERE current_price > 0
    WINDOW series AS (PARTITION BY symbol ORDER BY ts, tick_id)
),
on_time_ticks AS (
    SELECT *,
        row_number() OVER arrival AS position,
        lag(current_price) OVER arrival AS previous_price
    FROM (
        SELECT * FROM clean_ticks
        WHERE current_price > 0
        QUALIFY ts = max(ts) OVER (PARTITION BY symbol ORDER BY tick_id)
    )
    WINDOW arrival AS (PARTITION BY symbol ORDER BY tick_id)
),
tick_averages AS (
    WITH RECURSIVE steps AS (
        SELECT symbol, position, current_price AS ema12, current_price AS ema26, 0::DOUBLE AS signal
        FROM priced_ticks WHERE position = 1
        UNION ALL
        SELECT t.symbol, t.position,
            s.ema12 + 2 / 13 * (t.current_price - s.ema12) AS fast,
            s.ema26 + 2 / 27 * (t.current_price - s.ema26) AS slow,
            s.signal + 2 / 10 * (fast - slow - s.signal)
        FROM steps s JOIN priced_ticks t ON t.symbol = s.symbol AND t.position = s.position + 1
    )
    SELECT * FROM steps
),
clean_bars AS (
    SELECT bar_id, symbol, ts,
        if(isfinite(COLUMNS('price|volume')), COLUMNS('price|volume'), NULL),
        make_timestamp(epoch_us(ts))::DATE AS day
    FROM daily_bars
),
clean_updates AS (
    SELECT update_id, symbol, delivered_at, ts,
        if(isfinite(COLUMNS('price|volume')), COLUMNS('price|volume'), NULL),
        make_timestamp(epoch_us(ts))::DATE AS day
    FROM bar_updates
),
pooled_bars AS (
    SELECT *, false AS is_update FROM clean_bars
    UNION ALL BY NAME
    SELECT * EXCLUDE (update_id), update_id AS bar_id, true AS is_update FROM clean_updates
),
winning_bars AS (
    SELECT *, bool_or(NOT is_update) OVER (PARTITION BY symbol, day) AS in_history
    FROM pooled_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, day ORDER BY is_update DESC, delivered_at DESC, bar_id DESC) = 1
),
-- The complete feature rows of the history alone, and of history and updates pooled.
bar_samples AS (
    SELECT *,
        [prev_close_price, open_price, high_price, low_price, price_change, price_change_pct,
            high_low_diff, close_open_diff, ma5, ma10, volatility5, momentum] AS features,
        row_number() OVER (PARTITION BY scope, symbol ORDER BY ts, is_update, bar_id) AS position,
        count(*) OVER (PARTITION BY scope, symbol) AS n
    FROM (
        SELECT *,
            current_price - lag(current_price) OVER series AS price_change,
            price_change / nullif(lag(current_price) OVER series, 0) * 100 AS price_change_pct,
            high_price - low_price AS high_low_diff,
            current_price - open_price AS close_open_diff,
            avg(current_price) OVER (series ROWS 4 PRECEDING) AS ma5,
            avg(current_price) OVER (series ROWS 9 PRECEDING) AS ma10,
            stddev_samp(current_price) OVER (series ROWS 4 PRECEDING) AS volatility5,
            current_price - lag(current_price, 5) OVER series AS momentum,
            count(current_price) OVER (series ROWS 9 PRECEDING) AS known_closes
        FROM (
            SELECT 'history' AS scope, * FROM pooled_bars WHERE NOT is_update
            UNION ALL
            SELECT 'pooled' AS scope, * FROM pooled_bars
        )
        WINDOW series AS (PARTITION BY scope, symbol ORDER BY ts, is_update, bar_id)
    )
    WHERE known_closes = 10
        AND price_change_pct + prev_close_price + open_price + high_price + low_price + volume IS NOT NULL
),
usable_forecasts AS (
    SELECT *, make_timestamp(epoch_us(ts))::DATE AS day
    FROM prediction_log
    WHERE isfinite(predicted_price) AND isfinite(actual_price) AND actual_price > 0
),
-- The metrics entry, training run and tick that count at each instant.
metric_entries AS (
    SELECT metric_id, symbol, ts,
        coalesce(isfinite(r2) AND isfinite(prediction_accuracy), false) AS rated,
        if(rated, least(greatest(50 * r2 + 50 * prediction_accuracy, 0), 100), 0) AS score
    FROM metrics_log
    QUALIFY metric_id = max(metric_id) OVER (PARTITION BY symbol, ts)
),
current_scores AS (
    SELECT symbol, arg_max(score, ts) AS score FROM metric_entries GROUP BY symbol
),
live_runs AS (
    SELECT * FROM training_log QUALIFY run_id = max(run_id) OVER (PARTITION BY symbol, ts)
),
outcomes AS (
    SELECT symbol, ts, arg_min(current_price, tick_id) AS outcome FROM priced_ticks GROUP BY symbol, ts
),
checked_polls AS (
    SELECT *,
        CASE
            WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN coalesce(body, '') = '' THEN 'empty_body'
            WHEN NOT json_valid(body) THEN 'not_json_object'
            WHEN json_type(body) <> 'OBJECT' THEN 'not_json_object'
        END AS reason
    FROM quote_polls
),
-- As text, a JSON string keeps its quotes, so only JSON numbers can be cast.
polled_ticks AS (
    SELECT poll_id, symbol, polled_at AS ts,
        try_cast(coalesce((quote -> 'c')::VARCHAR, '0') AS DOUBLE) AS current_price,
        try_cast(coalesce((quote -> 'o')::VARCHAR, '0') AS DOUBLE) AS open_price,
        try_cast(coalesce((quote -> 'h')::VARCHAR, '0') AS DOUBLE) AS high_price,
        try_cast(coalesce((quote -> 'l')::VARCHAR, '0') AS DOUBLE) AS low_price,
        try_cast(coalesce((quote -> 'v')::VARCHAR, '0') AS DOUBLE) AS volume
    FROM (SELECT *, if(reason IS NULL, body, NULL) AS quote FROM checked_polls)
    WHERE reason IS NULL
),
topic_ticks AS (
    SELECT fields ->> 'symbol' AS symbol,
        try_cast((fields ->> 'timestamp') || '+00' AS TIMESTAMPTZ) AS ts,
        message_id,
        try_cast((fields -> 'current_price')::VARCHAR AS DOUBLE) AS current_price,
        try_cast((fields -> 'open')::VARCHAR AS DOUBLE) AS open_price,
        try_cast((fields -> 'high')::VARCHAR AS DOUBLE) AS high_price,
        try_cast((fields -> 'low')::VARCHAR AS DOUBLE) AS low_price,
        try_cast((fields -> 'volume')::VARCHAR AS DOUBLE) AS volume
    FROM (SELECT message_id, if(json_valid(payload), payload, NULL) AS fields FROM tick_messages)
    WHERE json_type(fields, '$.symbol') = 'VARCHAR' AND symbol <> '' AND ts IS NOT NULL AND current_price > 0
        AND regexp_full_match(fields ->> 'timestamp', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?')
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY message_id) = 1
),
text_files AS (
    SELECT *,
        regexp_split_to_array(content, '\r?\n') AS lines,
        [trim(name, ' ') FOR name IN string_split(lines[1], ',')] AS names,
        coalesce(len([line FOR line IN lines[2:] IF line <> '']), 0) AS line_count
    FROM data_files
),
price_files AS (
    SELECT *, upper(split_part(path[5:], '_', 1)) AS symbol
    FROM text_files
    WHERE regexp_full_match(path, 'raw/[^/_]+_[^/]*\.csv')
),
file_lines AS (
    SELECT *,
        [trim(field, ' ') FOR field IN string_split(line, ',')] AS fields,
        [if(regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(field AS DOUBLE)),
            try_cast(field AS DOUBLE), NULL) FOR field IN fields] AS numbers,
        fields[list_position(names, 'timestamp')] AS time_text,
        try_cast(time_text || '+00' AS TIMESTAMPTZ) AS ts,
        CASE
            WHEN NOT list_contains(names, 'timestamp') THEN 'no_timestamp_column'
            WHEN len(fields) <> len(names) THEN 'field_count'
            WHEN ts IS NULL
                OR NOT regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?')
                THEN 'bad_timestamp'
        END AS reason
    FROM (
        SELECT path, modified_at, symbol, names, lines[1] AS header,
            unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM price_files
    )
    WHERE line_no > 1 AND line <> ''
),
loaded_lines AS (
    SELECT path, modified_at, line_no, symbol, ts,
        numbers[list_position(names, 'prev_close_price')] AS prev_close_price,
        numbers[coalesce(list_position(names, 'open_price'), list_position(names, 'open'))] AS open_price,
        numbers[coalesce(list_position(names, 'high_price'), list_position(names, 'high'))] AS high_price,
        numbers[coalesce(list_position(names, 'low_price'), list_position(names, 'low'))] AS low_price,
        numbers[coalesce(list_position(names, 'current_price'), list_position(names, 'close'))] AS current_price,
        numbers[list_position(names, 'volume')] AS volume
    FROM file_lines
    WHERE reason IS NULL
)
