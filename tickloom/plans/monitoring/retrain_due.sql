WITH last_runs AS (
    SELECT symbol, ts AS last_trained, test_direction_accuracy AS accuracy
    FROM training_log
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, run_id DESC) = 1
),
flags AS (
    SELECT symbol, last_trained,
        count(*) FILTER (last_trained IS NULL OR ts > last_trained) AS new_points,
        new_points >= 30 AS enough_new,
        coalesce(isfinite(accuracy) AND accuracy < 0.95, false) AS low_accuracy,
        coalesce(last_trained + INTERVAL 120 MINUTES <= (SELECT max(ts) FROM ticks), false) AS too_old
    FROM ticks LEFT JOIN last_runs USING (symbol)
    GROUP BY symbol, last_trained, accuracy
)
SELECT *, enough_new OR low_accuracy OR too_old AS due FROM flags
