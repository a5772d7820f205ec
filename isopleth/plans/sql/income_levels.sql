SELECT * FROM incomes
