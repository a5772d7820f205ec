SELECT * FROM mentions
