WITH earlier AS (
    SELECT indicator, iso_code, year AS old_year, value AS old_value FROM fetches
    WHERE db_code = 2 AND value IS NOT NULL AND fetched_at < TIMESTAMPTZ '2022-12-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY indicator, iso_code ORDER BY year DESC, seq DESC) = 1
)
SELECT indicator, iso_code,
    if(old_year IS NULL, 'added', if(old_year <> year, 'newer_year', 'revised'))
        AS change,
    old_year, old_value, year AS new_year, value AS new_value
FROM newest_observations LEFT JOIN earlier USING (indicator, iso_code)
WHERE db_code = 2 AND (old_year IS DISTINCT FROM year OR old_value <> value)
