SELECT *
FROM (SELECT iso_code, year, sum(co2) AS co2 FROM panel WHERE co2 IS NOT NULL GROUP BY 1, 2)
NATURAL JOIN (
    SELECT iso_code, year, sum(coalesce(total_affected, 0))::BIGINT AS total_affected
    FROM climate_rows GROUP BY 1, 2
)
