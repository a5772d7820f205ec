SELECT iso_code, disaster_type, events, geom
FROM shapes LEFT JOIN (
    SELECT iso_code, disaster_type, count(*) AS events
    FROM climate_rows WHERE year >= 2000 GROUP BY 1, 2
) USING (iso_code)
