WITH used AS (
    SELECT iso_code, coalesce(income_level, 'Unclassified') AS level,
        sum(population) OVER (PARTITION BY level) AS people
    FROM main_series LEFT JOIN incomes USING (iso_code) JOIN countries ON iso_code = iso3
    WHERE population > 0
)
SELECT level AS income_level, disaster_type, count(*) AS events,
    count(DISTINCT iso_code) AS countries_hit,
    sum(coalesce(total_affected, 0))::BIGINT AS total_affected,
    sum(coalesce(total_deaths, 0))::BIGINT AS total_deaths, max(people) AS population,
    sum(coalesce(total_affected, 0)) / max(people) * 100 AS affected_pct
FROM current_events JOIN used USING (iso_code) WHERE year >= 2000 GROUP BY 1, 2
