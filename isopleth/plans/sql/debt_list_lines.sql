SELECT seq AS line, c0 AS country, c2 AS rating, c1 AS reviewed FROM debt_grid
