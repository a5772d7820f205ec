SELECT record_id, updated_at, coalesce(iso_code, '0') AS iso_code,
    coalesce(total_affected, 0) AS total_affected, coalesce(total_deaths, 0) AS total_deaths,
    coalesce(damage_kusd, 0) AS damage_kusd
FROM disasters
