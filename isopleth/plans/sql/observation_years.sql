SELECT iso_code,
    max(year) FILTER (indicator = 'SP.POP.TOTL') AS population,
    max(year) FILTER (indicator = 'EG.ELC.ACCS.ZS') AS electricity,
    max(year) FILTER (indicator = 'EG.CFT.ACCS.ZS') AS cooking,
    max(year) FILTER (indicator = 'AG.LND.FRST.ZS') AS forest
FROM newest_observations WHERE db_code = 2 GROUP BY iso_code HAVING population IS NOT NULL
