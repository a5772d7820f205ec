SELECT iso_code, country, year,
    renewables_electricity / nullif(fossil_electricity + renewables_electricity, 0) * 100
        AS share_renewables
FROM panel
