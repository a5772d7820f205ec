WITH held AS (
    SELECT source, code, count(*) AS row_count
    FROM (
        SELECT 'disasters' AS source, iso_code AS code FROM disasters
        UNION ALL SELECT 'indicators', iso_code FROM indicators
        UNION ALL SELECT 'country_panel', iso_code FROM country_panel
        UNION ALL SELECT 'index_scores', iso3 FROM index_scores
        UNION ALL SELECT 'outlook', iso FROM outlook
        UNION ALL SELECT 'income_groups', code FROM income_groups
        UNION ALL SELECT 'geometries', iso_code FROM geometries
    )
    GROUP BY 1, 2
),
expected AS (
    SELECT iso3 AS code, unnest(['disasters', 'indicators', 'country_panel', 'index_scores',
        'outlook', 'income_groups', 'geometries']) AS source
    FROM countries
)
SELECT source, code, if(code IS NULL, 'no_code', 'unknown') AS problem, row_count
FROM held ANTI JOIN expected USING (source, code)
UNION ALL
SELECT source, code, 'absent', 0 FROM expected ANTI JOIN held USING (source, code)
