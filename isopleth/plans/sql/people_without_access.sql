SELECT service, continent, count(*) AS countries_counted, sum(people) AS population,
    sum(people * (100 - served) / 100) AS people_without,
    sum(people * served) / sum(people) AS access_pct
FROM (
    SELECT continent, population AS people, unnest(['electricity', 'cooking']) AS service,
        unnest([electricity, cooking]) AS served
    FROM main_series JOIN countries ON iso_code = iso3 WHERE population > 0
)
WHERE served IS NOT NULL GROUP BY service, ROLLUP (continent)
