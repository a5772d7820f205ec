WITH damage AS (
    SELECT iso_code, year, sum(damage_kusd)::BIGINT AS damage_kusd FROM current_events
    WHERE year >= 2008 AND iso_code IS NOT NULL AND damage_kusd IS NOT NULL GROUP BY 1, 2
)
SELECT damage.*, value * 1e9 AS gdp, cells.year AS gdp_year,
    damage_kusd * 1e3 / nullif(gdp, 0) * 100 AS damage_pct
FROM damage LEFT JOIN (FROM outlook_cells WHERE subject_code = 'NGDPD') AS cells
    ON iso_code = iso AND cells.year BETWEEN damage.year - 4 AND damage.year
QUALIFY row_number() OVER (
    PARTITION BY iso_code, damage.year ORDER BY cells.year DESC, seq DESC) = 1
