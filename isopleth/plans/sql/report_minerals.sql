SELECT country, unit, prod_2020, share_pct, mineral,
    coalesce(iso_code, 'not found') AS iso_code, coalesce(continent, 'not found') AS continent
FROM producer_lines LEFT JOIN name_matches ON country = name LEFT JOIN countries ON iso_code = iso3
WHERE for_transition
