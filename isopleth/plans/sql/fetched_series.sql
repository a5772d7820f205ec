SELECT * FROM fetches
WHERE db_code = 2
    AND indicator IN ('SP.POP.TOTL', 'EG.ELC.ACCS.ZS', 'EG.CFT.ACCS.ZS', 'AG.LND.FRST.ZS')
