SELECT iso_code, country, year, co2, coal_co2, population FROM panel
