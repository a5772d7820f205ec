SELECT iso_code, count(*) AS points, regr_slope(co2_per_capita, year) AS slope,
    avg(co2_per_capita) + slope * (2030 - avg(year)) AS projected_2030
FROM panel JOIN countries ON iso_code = iso3
WHERE year >= 1990 AND co2_per_capita IS NOT NULL
GROUP BY iso_code HAVING count(DISTINCT year) >= 5
