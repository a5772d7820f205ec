SELECT iso_code, country, year, co2_per_capita FROM panel
ORDER BY year, co2_per_capita DESC NULLS LAST, country
