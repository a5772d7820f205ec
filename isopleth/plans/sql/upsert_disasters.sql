SELECT record_id, updated_at, iso_code, year, disaster_type, total_affected,
    CASE
        WHEN updated_at < TIMESTAMPTZ '2022-01-01 00:00:00+00' THEN 'kept'
        WHEN first_seen < TIMESTAMPTZ '2022-01-01 00:00:00+00' THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM current_records
JOIN (SELECT record_id, min(updated_at) AS first_seen FROM disasters GROUP BY 1) USING (record_id)
