SELECT continent, disaster_type,
    (row_number() OVER (
        PARTITION BY continent, disaster_type ORDER BY total_affected DESC, record_id
    ))::INT AS "position",
    record_id, name_short AS country, year, total_affected
FROM current_events JOIN countries ON iso_code = iso3
WHERE total_affected IS NOT NULL QUALIFY "position" <= 20
