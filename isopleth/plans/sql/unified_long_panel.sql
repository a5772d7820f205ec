SELECT * FROM (
    SELECT 'country_panel' AS source, indicator, iso_code, year, value
    FROM panel UNPIVOT (value FOR indicator IN (COLUMNS(* EXCLUDE (iso_code, country, year))))
    UNION ALL
    SELECT 'indicators', indicator, iso_code, year, value FROM fetches WHERE db_code = 2
    UNION ALL
    SELECT 'index_scores', member_path, iso3, year, value FROM index_cells
    UNION ALL
    SELECT 'projections', 'population_1jan', iso3, year, population_1jan
    FROM projections JOIN countries ON loc_id = iso_numeric WHERE variant = 'Medium'
)
WHERE iso_code IS NOT NULL AND NOT isnan(value)
