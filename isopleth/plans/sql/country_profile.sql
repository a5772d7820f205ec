SELECT iso_code, name_short AS country, continent, income_level, population, electricity, forest,
    co2_per_capita, gain, coalesce(events, 0) AS climate_events,
    coalesce(affected, 0)::BIGINT AS people_affected
FROM (SELECT iso3 AS iso_code, name_short, continent FROM countries)
LEFT JOIN incomes USING (iso_code)
LEFT JOIN main_series USING (iso_code)
LEFT JOIN (
    SELECT iso_code, last(co2_per_capita ORDER BY year, country) AS co2_per_capita
    FROM panel WHERE co2_per_capita IS NOT NULL GROUP BY 1
) USING (iso_code)
LEFT JOIN (
    SELECT iso3 AS iso_code, score AS gain FROM scores WHERE member_path = 'resources/gain/gain.csv'
) USING (iso_code)
LEFT JOIN (
    SELECT iso_code, count(*) AS events, sum(total_affected) AS affected
    FROM current_events WHERE year >= 2020 GROUP BY 1
) USING (iso_code)
