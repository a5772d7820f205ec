SELECT geom, iso_code, country_name, year, value,
    if(iso_code IN ('CMR', 'CAF', 'COD', 'COG', 'GAB', 'GNQ'), 'congo_basin', NULL) AS congo_basin
FROM shapes LEFT JOIN forests USING (iso_code) JOIN countries ON iso_code = iso3
WHERE continent = 'Africa'
