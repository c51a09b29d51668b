SELECT * FROM polled_ticks
