SELECT * FROM debt_lines
