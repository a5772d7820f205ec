SELECT member_path, iso3 AS iso_code, name AS country_name, year, value FROM index_cells
