SELECT * FROM topic_ticks
