SELECT * EXCLUDE (day) FROM clean_ticks
