-- Tables that the statements in this folder have in common. They are put in front of each one.
WITH
panel AS (
    SELECT country, year, iso_code,
        CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (country, year, iso_code)))
            THEN COLUMNS(* EXCLUDE (country, year, iso_code)) END
    FROM country_panel
),
fetches AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value) FROM indicators
),
newest_observations AS (
    SELECT * FROM fetches
    WHERE iso_code IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY db_code, indicator, iso_code ORDER BY year DESC, seq DESC) = 1
),
main_series AS (
    SELECT iso_code,
        max(value) FILTER (indicator = 'SP.POP.TOTL') AS population,
        max(value) FILTER (indicator = 'EG.ELC.ACCS.ZS') AS electricity,
        max(value) FILTER (indicator = 'EG.CFT.ACCS.ZS') AS cooking,
        max(value) FILTER (indicator = 'AG.LND.FRST.ZS') AS forest,
        max(year) AS newest_year
    FROM newest_observations
    WHERE db_code = 2
        AND indicator IN ('SP.POP.TOTL', 'EG.ELC.ACCS.ZS', 'EG.CFT.ACCS.ZS', 'AG.LND.FRST.ZS')
    GROUP BY iso_code
),
forests AS (
    SELECT iso_code, country_name, year, value FROM newest_observations
    WHERE db_code = 2 AND indicator = 'AG.LND.FRST.ZS'
),
climate_rows AS (
    SELECT * FROM disasters WHERE disaster_type IN ('Drought', 'Storm', 'Flood')
),
yearly_events AS (
    SELECT year, disaster_type, coalesce(iso_code, '0') AS iso_code,
        sum(coalesce(total_affected, 0))::BIGINT AS total_affected, count(*) AS events
    FROM climate_rows WHERE year >= 2000 GROUP BY 1, 2, 3
),
current_records AS (
    SELECT * FROM disasters
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY updated_at DESC) = 1
),
current_events AS (
    SELECT * FROM current_records WHERE disaster_type IN ('Drought', 'Storm', 'Flood')
),
outlook_cells AS (
    SELECT *, try_cast(bare AS DOUBLE) AS value,
        CASE WHEN regexp_full_match(signed, number) THEN try_cast(signed AS DOUBLE) END
            AS signed_value
    FROM (
        SELECT *, header[2:]::INT AS year,
            trim(replace(replace(cell, ',', ''), '-', ''), ' ') AS bare,
            trim(replace(cell, ',', ''), ' ') AS signed,
            '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?' AS number
        FROM outlook UNPIVOT (cell FOR header IN (COLUMNS('^y[0-9]{4}$')))
    )
    WHERE regexp_full_match(bare, number)
),
economies AS (
    SELECT iso AS iso_code,
        max(value * 1e9) FILTER (subject_code = 'NGDPD') AS gdp,
        max(year) FILTER (subject_code = 'NGDPD') AS gdp_year,
        max(value) FILTER (subject_code = 'NGDPDPC') AS gdp_per_capita,
        max(year) FILTER (subject_code = 'NGDPDPC') AS gdp_per_capita_year
    FROM (
        SELECT * FROM outlook_cells
        WHERE year BETWEEN 2018 AND 2022 AND iso IS NOT NULL
            AND subject_code IN ('NGDPD', 'NGDPDPC')
        QUALIFY row_number() OVER (PARTITION BY iso, subject_code ORDER BY year DESC, seq DESC) = 1
    )
    GROUP BY iso
),
incomes AS (
    SELECT code AS iso_code, income_group AS income_level FROM income_groups
    WHERE code IS NOT NULL AND income_group IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY seq DESC) = 1
),
index_cells AS (
    SELECT member_path, iso3, name, header[2:]::INT AS year, if(isnan(cell), NULL, cell) AS value
    FROM index_scores UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS('^y[0-9]{4}$')))
),
scores AS (
    SELECT member_path, iso3, if(isnan(y2020), NULL, y2020) AS score FROM index_scores
),
producer_lines AS (
    SELECT seq, sheet AS mineral, unit, production_2020 AS prod_2020, country AS written,
        if(isnan(share_pct), NULL, share_pct) AS share_pct,
        CASE country WHEN 'Congo, D.R.' THEN 'Congo, Dem. Rep.' ELSE country END AS country,
        sheet IN ('Cobalt', 'Copper', 'Chromium (Cr2O3)', 'Manganese', 'Platinum', 'Aluminium',
            'Lithium (Li2O)') AS for_transition
    FROM minerals WHERE country IS DISTINCT FROM 'Total'
),
mentions AS (
    SELECT * FROM (
        SELECT country AS name, 'minerals' AS source FROM minerals
        UNION ALL SELECT c0, 'debt_grid' FROM debt_grid
        UNION ALL SELECT location, 'projections' FROM projections
    )
    WHERE name IS NOT NULL
),
spellings AS (
    SELECT name, lower(trim(name, ' ')) AS plain
    FROM (SELECT name FROM mentions UNION SELECT country FROM producer_lines)
),
equal_names AS (
    SELECT name, iso3 FROM spellings JOIN countries ON plain = lower(iso3)
    UNION SELECT name, iso3 FROM spellings JOIN countries ON plain = lower(name_short)
),
name_matches AS (
    SELECT name, if(count(*) = 1, min(iso3), NULL) AS iso_code,
        if(count(*) = 1, min(how), 'ambiguous') AS outcome
    FROM (
        SELECT name, iso3, 'exact' AS how FROM equal_names
        UNION ALL
        SELECT name, iso3, 'pattern'
        FROM (FROM spellings ANTI JOIN equal_names USING (name))
        JOIN (FROM countries WHERE name_pattern <> '') ON try(regexp_matches(plain, name_pattern))
    )
    GROUP BY name
),
debt_lines AS (
    SELECT seq, iso_code, nullif(nullif(c2, '…'), '') AS debt_distress
    FROM debt_grid JOIN name_matches ON c0 = name WHERE iso_code IS NOT NULL
),
ratings AS (
    SELECT iso_code, debt_distress FROM debt_lines
    QUALIFY row_number() OVER (PARTITION BY iso_code ORDER BY seq DESC) = 1
),
shapes AS (
    SELECT geom, iso_code FROM geometries WHERE seq > (SELECT min(seq) FROM geometries)
    QUALIFY row_number() OVER (PARTITION BY iso_code ORDER BY seq) = 1
),
growth AS (
    SELECT loc_id, variant, first(location ORDER BY year) AS location,
        max(if(isnan(population_1jan), NULL, population_1jan)) FILTER (year = 2022) AS y2022,
        max(if(isnan(population_1jan), NULL, population_1jan)) FILTER (year = 2050) AS y2050,
        (y2050 - y2022) / nullif(y2022, 0) * 100 AS change
    FROM projections
    WHERE year IN (2022, 2050) AND loc_id IN (SELECT iso_numeric FROM countries)
    GROUP BY loc_id, variant
)
