SELECT iso_code, if(is_total, 'Total', disaster_type) AS disaster_type, is_total,
    count(*) AS events, sum(coalesce(total_affected, 0))::BIGINT AS total_affected,
    sum(coalesce(total_deaths, 0))::BIGINT AS total_deaths,
    sum(coalesce(damage_kusd, 0))::BIGINT AS damage_kusd
FROM (
    SELECT *, unnest([false, true]) AS is_total FROM disasters
    WHERE iso_code IS NOT NULL AND disaster_type IS NOT NULL
)
GROUP BY 1, 2, 3
