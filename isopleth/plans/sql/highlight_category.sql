SELECT record_id, updated_at, disaster_type,
    if(disaster_type = 'Drought', 'Drought', NULL) AS drought,
    if(disaster_subtype = 'Multi-year', 'Multi-year', NULL) AS disaster_subtype
FROM disasters
