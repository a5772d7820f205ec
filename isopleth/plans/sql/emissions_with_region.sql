SELECT iso_code, country, year, co2, region_name
FROM panel LEFT JOIN (
    SELECT code, last(region_name ORDER BY seq) AS region_name FROM income_groups GROUP BY code
) ON iso_code = code
