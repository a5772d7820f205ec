WITH RECURSIVE locations AS (
    SELECT loc_id, min(parent_id) AS parent, min(location) AS location FROM projections GROUP BY 1
),
walk(amount, loc_id, visited) AS (
    SELECT DISTINCT population_1jan, loc_id, [loc_id]
    FROM projections JOIN countries ON loc_id = iso_numeric
    WHERE variant = 'Medium' AND year = 2050 AND NOT isnan(population_1jan)
    UNION ALL
    SELECT amount, parent, list_append(visited, parent) FROM walk JOIN locations USING (loc_id)
    WHERE NOT list_contains(visited, parent)
)
SELECT loc_id, location, count(*) AS members, sum(amount) AS population_2050,
    (max(len(visited)) - 1)::INT AS depth
FROM walk LEFT JOIN locations USING (loc_id) WHERE len(visited) > 1 GROUP BY 1, 2
