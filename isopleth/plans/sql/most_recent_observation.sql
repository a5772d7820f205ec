SELECT db_code, indicator, iso_code, country_name, year, value FROM newest_observations
