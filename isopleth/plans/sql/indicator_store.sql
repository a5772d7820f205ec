SELECT * FROM fetches WHERE db_code = 2 AND indicator IN ('EG.ELC.ACCS.ZS', 'EG.CFT.ACCS.ZS')
