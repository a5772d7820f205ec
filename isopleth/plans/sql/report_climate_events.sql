WITH recent AS (
    SELECT iso_code, unnest([disaster_type, 'Total']) AS kind, total_affected
    FROM climate_rows WHERE year >= 2020
),
totals AS (
    SELECT iso_code, kind AS disaster_type,
        sum(coalesce(total_affected, 0))::BIGINT AS total_affected, count(*) AS events
    FROM recent GROUP BY 1, 2
)
SELECT totals.*, name_short AS country,
    total_affected / nullif(population, 0) * 100 AS total_affected_per_capita
FROM totals JOIN main_series USING (iso_code) JOIN countries ON iso_code = iso3
WHERE continent = 'Africa' AND total_affected_per_capita >= 1 AND disaster_type <> 'Storm'
