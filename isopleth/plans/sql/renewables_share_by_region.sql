WITH yearly AS (
    SELECT un_region, year, count(DISTINCT iso_code) AS countries_counted,
        sum(fossil_electricity) AS fossil, sum(renewables_electricity) AS renewables,
        renewables / nullif(fossil + renewables, 0) * 100 AS share_renewables
    FROM panel JOIN countries ON iso_code = iso3
    WHERE un_region IS NOT NULL AND fossil_electricity + renewables_electricity IS NOT NULL
    GROUP BY 1, 2
)
SELECT own.*, previous.share_renewables AS previous_share
FROM yearly AS own
LEFT JOIN yearly AS previous ON previous.un_region = own.un_region AND previous.year = own.year - 1
