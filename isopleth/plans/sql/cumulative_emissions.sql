WITH yearly AS (
    SELECT iso_code, year, sum(co2) AS co2 FROM panel JOIN countries ON iso_code = iso3
    WHERE co2 IS NOT NULL GROUP BY 1, 2
)
SELECT own.*, sum(own.co2) OVER (PARTITION BY own.iso_code ORDER BY own.year) AS cumulative_co2,
    (own.co2 - previous.co2) / nullif(previous.co2, 0) * 100 AS growth_pct,
    own.co2 / nullif(sum(own.co2) OVER (PARTITION BY own.year), 0) * 100 AS share_global_pct
FROM yearly AS own
LEFT JOIN yearly AS previous ON previous.iso_code = own.iso_code AND previous.year = own.year - 1
