WITH yearly AS (
    SELECT iso_code, year, sum(coalesce(total_affected, 0))::BIGINT AS total_affected
    FROM current_events WHERE iso_code IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2
)
SELECT *, total_affected / population * 100 AS affected_pct
FROM (
    SELECT *,
        (
            SELECT sum(total_affected)::BIGINT FROM yearly AS other
            WHERE other.iso_code = own.iso_code AND other.year BETWEEN own.year - 4 AND own.year
        ) AS affected_5y,
        (
            SELECT last(population ORDER BY panel.year, country) FROM panel
            WHERE panel.iso_code = own.iso_code AND panel.year <= own.year AND population > 0
        ) AS population
    FROM yearly AS own
)
