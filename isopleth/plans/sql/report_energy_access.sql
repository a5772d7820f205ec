SELECT iso_code, cooking, round_even(electricity * 100, 0) / 100 AS electricity,
    name_short AS country_name, continent,
    round_even(gdp_per_capita * 100, 0) / 100 AS gdp_per_capita, population,
    round_even(population / 1e6 * 100, 0) / 100 AS population_annotation
FROM main_series LEFT JOIN economies USING (iso_code) JOIN countries ON iso_code = iso3
WHERE cooking IS NOT NULL OR electricity IS NOT NULL
