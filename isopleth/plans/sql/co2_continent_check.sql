SELECT continent, year, coalesce(used, 0) AS rows_used, rebuilt, published,
    rebuilt / nullif(published, 0) AS ratio
FROM (
    SELECT continent, year, count(*) AS used, sum(co2) * 1e6 / sum(population) AS rebuilt
    FROM panel JOIN countries ON iso_code = iso3
    WHERE year >= 1800 AND co2 IS NOT NULL AND population > 0 GROUP BY 1, 2
)
FULL JOIN (
    SELECT country AS continent, year, co2_per_capita AS published FROM panel
    WHERE year >= 1800 AND country IN (SELECT continent FROM countries)
) USING (continent, year)
