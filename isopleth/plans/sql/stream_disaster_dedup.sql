SELECT DISTINCT record_id, updated_at, iso_code, year, disaster_type, total_affected,
    coalesce(name_short, 'not found') AS country, coalesce(continent, 'not found') AS continent
FROM disasters LEFT JOIN countries ON iso_code = iso3
