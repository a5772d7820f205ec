SELECT record_id, updated_at, iso_code, year, disaster_type, total_affected FROM current_records
