SELECT iso_code, country, year, co2,
    if(iso_code IN ('CMR', 'CAF', 'COD', 'COG', 'GAB', 'GNQ'), 'congo_basin', NULL) AS congo_basin
FROM panel
