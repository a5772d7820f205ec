SELECT iso_code, continent, electricity, gdp_per_capita,
    if(count(DISTINCT gdp_per_capita) OVER peers > 1,
        regr_slope(electricity, ln(gdp_per_capita)) OVER peers, NULL) AS slope,
    avg(electricity) OVER peers + slope * (ln(gdp_per_capita) - avg(ln(gdp_per_capita)) OVER peers)
        AS expected
FROM main_series JOIN economies USING (iso_code) JOIN countries ON iso_code = iso3
WHERE electricity IS NOT NULL AND gdp_per_capita > 0
WINDOW peers AS (PARTITION BY continent)
