SELECT record_id, updated_at, if(negative, NULL, total_affected) AS total_affected,
    if(negative, NULL, total_deaths) AS total_deaths, if(negative, NULL, damage_kusd) AS damage_kusd
FROM (
    SELECT *, total_affected < 0 OR total_deaths < 0 OR damage_kusd < 0 AS negative FROM disasters
)
