SELECT * FROM economies
