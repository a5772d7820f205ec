SELECT db_code, indicator, iso_code, year, last(value ORDER BY seq) AS value
FROM fetches
WHERE iso_code IS NOT NULL AND value IS NOT NULL
    AND fetched_at <= TIMESTAMPTZ '2022-12-01 00:00:00+00'
GROUP BY 1, 2, 3, 4
