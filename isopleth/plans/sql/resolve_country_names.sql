SELECT name, count(*) AS mentions, coalesce(outcome, 'unmatched') AS outcome,
    coalesce(iso_code, 'not found') AS iso_code, coalesce(name_short, 'not found') AS name_short,
    coalesce(continent, 'not found') AS continent
FROM mentions LEFT JOIN name_matches USING (name) LEFT JOIN countries ON iso_code = iso3
GROUP BY ALL
