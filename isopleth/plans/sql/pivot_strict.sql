WITH cells AS (
    SELECT iso_code, year, indicator, count(*) AS given, if(given = 1, max(value), NULL) AS cell
    FROM fetches
    WHERE db_code = 2 AND iso_code IS NOT NULL
        AND indicator IN ('SP.POP.TOTL', 'EG.ELC.ACCS.ZS', 'EG.CFT.ACCS.ZS', 'AG.LND.FRST.ZS')
    GROUP BY 1, 2, 3
)
SELECT iso_code, year,
    max(cell) FILTER (indicator = 'SP.POP.TOTL') AS population,
    max(cell) FILTER (indicator = 'EG.ELC.ACCS.ZS') AS electricity,
    max(cell) FILTER (indicator = 'EG.CFT.ACCS.ZS') AS cooking,
    max(cell) FILTER (indicator = 'AG.LND.FRST.ZS') AS forest,
    (count(*) FILTER (given > 1))::INT AS conflicts
FROM cells GROUP BY 1, 2
