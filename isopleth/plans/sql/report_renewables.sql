WITH latest AS (
    SELECT iso_code, country, max(year) AS last_year,
        arg_max(fossil_electricity, year) FILTER (fossil_electricity IS NOT NULL) AS fossil,
        arg_max(renewables_electricity, year) FILTER (renewables_electricity IS NOT NULL) AS green
    FROM panel JOIN countries ON iso_code = iso3 WHERE continent = 'Africa' GROUP BY 1, 2
)
SELECT * FROM (
    SELECT iso_code,
        CASE country
            WHEN 'Democratic Republic of Congo' THEN 'D.R.C'
            WHEN 'Sao Tome and Principe' THEN 'Sao Tome'
            WHEN 'Central African Republic' THEN 'C.A.R'
            ELSE country
        END AS country,
        last_year AS year, green / nullif(fossil + green, 0) * 100 AS share_renewables,
        unnest(['fossil fuels', 'renewables']) AS variable, unnest([fossil, green]) AS value
    FROM latest
)
WHERE value IS NOT NULL
