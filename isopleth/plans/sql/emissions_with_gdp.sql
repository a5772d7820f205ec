SELECT iso_code, country, year, co2, gdp FROM panel LEFT JOIN economies USING (iso_code)
