WITH marked AS (
    SELECT *, row_number() OVER cell = 1 OR value IS DISTINCT FROM lag(value) OVER cell AS starts
    FROM fetches WHERE iso_code IS NOT NULL
    WINDOW cell AS (PARTITION BY db_code, indicator, iso_code, year ORDER BY fetched_at, seq)
),
numbered AS (
    SELECT *, (sum(starts::INT) OVER cell)::INT AS version FROM marked
    WINDOW cell AS (PARTITION BY db_code, indicator, iso_code, year ORDER BY fetched_at, seq)
)
SELECT db_code, indicator, iso_code, year, version, max(value) AS value,
    min(fetched_at) AS valid_from,
    lead(valid_from) OVER (PARTITION BY db_code, indicator, iso_code, year ORDER BY version)
        AS valid_to,
    count(*) AS fetches
FROM numbered GROUP BY 1, 2, 3, 4, 5
