SELECT iso_code, country, year, co2_per_capita, income_level
FROM panel LEFT JOIN incomes USING (iso_code)
