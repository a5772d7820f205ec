SELECT db_code, indicator, iso_code, year, value, seq, fetched_at
FROM fetches WHERE iso_code IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY db_code, indicator, iso_code, year) AND value IS NOT NULL
