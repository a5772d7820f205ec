WITH ranks AS (
    SELECT iso3 AS iso_code, year, value AS gain,
        row_number() OVER (PARTITION BY year ORDER BY value DESC, iso3) AS rank
    FROM index_cells WHERE member_path = 'resources/gain/gain.csv' AND value IS NOT NULL
)
SELECT own.*, previous.rank - own.rank AS places_gained
FROM ranks AS own
LEFT JOIN ranks AS previous ON previous.iso_code = own.iso_code AND previous.year = own.year - 1
