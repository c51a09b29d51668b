SELECT * EXCLUDE (day)
FROM clean_ticks
WHERE ts >= (SELECT max(ts) FROM ticks) - INTERVAL 168 HOURS
