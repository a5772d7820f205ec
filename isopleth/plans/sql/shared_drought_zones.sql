WITH RECURSIVE hit AS (
    SELECT DISTINCT disaster_id, iso_code FROM current_records JOIN countries ON iso_code = iso3
    WHERE disaster_type = 'Drought' AND year >= 2000
),
links AS (
    SELECT DISTINCT one.iso_code AS a, other.iso_code AS b
    FROM hit AS one JOIN hit AS other USING (disaster_id)
),
reach(iso_code, reached) AS (
    SELECT iso_code, iso_code FROM hit
    UNION SELECT iso_code, b FROM reach JOIN links ON reached = a
)
SELECT iso_code, min(reached) AS "zone", count(*) AS zone_size FROM reach GROUP BY iso_code
