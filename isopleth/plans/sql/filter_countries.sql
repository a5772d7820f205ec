SELECT record_id, updated_at, iso_code, year, disaster_type, location, total_affected
FROM disasters JOIN countries ON iso_code = iso3
WHERE un_region IN ('Western Africa', 'Eastern Africa')
