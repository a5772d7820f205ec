SELECT record_id, iso_code, year, disaster_type, total_deaths FROM current_records
ORDER BY total_deaths DESC NULLS LAST, record_id LIMIT 20
