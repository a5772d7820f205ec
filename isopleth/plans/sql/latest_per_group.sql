SELECT iso_code, disaster_type, max(year) AS year,
    last(location ORDER BY place) FILTER (location IS NOT NULL) AS location,
    last(total_deaths ORDER BY place) FILTER (total_deaths IS NOT NULL) AS total_deaths,
    last(total_affected ORDER BY place) FILTER (total_affected IS NOT NULL) AS total_affected,
    last(damage_kusd ORDER BY place) FILTER (damage_kusd IS NOT NULL) AS damage_kusd
FROM (
    SELECT *, row_number() OVER (ORDER BY year NULLS LAST, updated_at, record_id) AS place
    FROM disasters WHERE iso_code IS NOT NULL AND disaster_type IS NOT NULL
)
GROUP BY 1, 2
