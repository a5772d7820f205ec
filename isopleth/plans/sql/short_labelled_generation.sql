SELECT iso_code,
    CASE country
        WHEN 'Democratic Republic of Congo' THEN 'D.R.C'
        WHEN 'Sao Tome and Principe' THEN 'Sao Tome'
        WHEN 'Central African Republic' THEN 'C.A.R'
        ELSE country
    END AS country,
    year, renewables_electricity
FROM panel
