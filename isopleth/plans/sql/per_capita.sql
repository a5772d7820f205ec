SELECT record_id, updated_at, iso_code,
    damage_kusd / nullif(population, 0) AS damage_kusd_per_capita,
    total_affected / nullif(population, 0) * 100 AS total_affected_per_capita
FROM disasters LEFT JOIN main_series USING (iso_code)
