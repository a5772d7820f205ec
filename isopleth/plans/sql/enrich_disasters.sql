SELECT record_id, iso_code, coalesce(name_short, 'not found') AS country,
    coalesce(continent, 'not found') AS continent, income_level, debt_distress, population, gdp
FROM current_records
LEFT JOIN incomes USING (iso_code)
LEFT JOIN ratings USING (iso_code)
LEFT JOIN main_series USING (iso_code)
LEFT JOIN economies USING (iso_code)
LEFT JOIN countries ON iso_code = iso3
