SELECT record_id, updated_at, iso_code, year, disaster_type
FROM climate_rows WHERE year BETWEEN 2000 AND 2022
