SELECT * FROM checked_polls WHERE reason IS NOT NULL
