SELECT * FROM fetches WHERE iso_code IS NOT NULL AND value IS NOT NULL
