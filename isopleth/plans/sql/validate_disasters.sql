SELECT record_id, updated_at, rule, count(*) AS copies
FROM (
    SELECT record_id, updated_at, unnest([
        if(year IS NULL, 'missing_year', NULL),
        if(year < 1900 OR year > year(timezone('UTC', updated_at)), 'impossible_year', NULL),
        if(coalesce(trim(disaster_type, ' '), '') = '', 'missing_type', NULL),
        if(disaster_type NOT IN ('Drought', 'Storm', 'Flood')
            AND lower(trim(disaster_type, ' ')) IN ('drought', 'storm', 'flood'),
            'miswritten_type', NULL),
        if(iso3 IS NULL, 'unknown_country', NULL),
        if(total_affected < 0 OR total_deaths < 0 OR damage_kusd < 0, 'negative_impact', NULL)
    ]) AS rule
    FROM disasters LEFT JOIN countries ON iso_code = iso3
)
WHERE rule IS NOT NULL GROUP BY 1, 2, 3
