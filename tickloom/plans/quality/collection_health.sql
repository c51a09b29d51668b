WITH numbered AS (
    SELECT symbol, http_status, make_timestamp(epoch_us(polled_at))::DATE AS day,
        row_number() OVER (PARTITION BY symbol, day ORDER BY polled_at, poll_id) AS position
    FROM quote_polls
),
streaks AS (
    SELECT *,
        position - max(if(http_status = 200, position, 0)) OVER (PARTITION BY symbol, day ORDER BY position) AS run
    FROM numbered
)
SELECT symbol, day, count(*) AS polls,
    count(*) FILTER (http_status = 200) AS answered,
    count(*) FILTER (http_status = 429) AS rate_limited,
    count(*) FILTER (http_status IS NULL) AS no_response,
    polls - answered - rate_limited - no_response AS other_errors,
    (polls - answered) / polls AS failure_rate,
    max(run) AS longest_failure_run
FROM streaks
GROUP BY symbol, day
