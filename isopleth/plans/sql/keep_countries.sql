SELECT * FROM panel WHERE iso_code IN (SELECT iso3 FROM countries)
