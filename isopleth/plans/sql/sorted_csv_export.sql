SELECT record_id, updated_at, nullif(iso_code, '') AS iso_code, year,
    nullif(disaster_type, '') AS disaster_type, nullif(location, '') AS location, total_affected
FROM disasters
