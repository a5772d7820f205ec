SELECT year, disaster_type, sum(coalesce(total_affected, 0))::BIGINT AS total_affected,
    sum(coalesce(total_deaths, 0))::BIGINT AS total_deaths,
    sum(coalesce(damage_kusd, 0))::BIGINT AS damage_kusd, count(*) AS events
FROM disasters WHERE year IS NOT NULL AND disaster_type IS NOT NULL GROUP BY 1, 2
