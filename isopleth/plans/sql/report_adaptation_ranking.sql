WITH scored AS (
    SELECT iso3 AS iso_code,
        max(score) FILTER (member_path = 'resources/gain/gain.csv') AS gain,
        max(score) FILTER (member_path = 'resources/vulnerability/vulnerability.csv')
            AS vulnerability,
        max(score) FILTER (member_path = 'resources/readiness/readiness.csv') AS readiness
    FROM scores GROUP BY iso3
    HAVING gain IS NOT NULL AND vulnerability IS NOT NULL AND readiness IS NOT NULL
),
shown AS (
    SELECT * FROM scored
    LEFT JOIN ratings USING (iso_code)
    LEFT JOIN incomes USING (iso_code)
    LEFT JOIN main_series USING (iso_code)
    LEFT JOIN countries ON iso_code = iso3
    WHERE coalesce(debt_distress, '') NOT IN ('Low', 'Moderate')
)
SELECT round_even(gain * 10, 0) / 10 AS gain, vulnerability, readiness, population,
    if(gain IS NULL, NULL, coalesce(name_short, 'not found')) AS country,
    if(gain IS NULL, NULL, coalesce(continent, 'not found')) AS continent,
    if(income_level = 'Low income', income_level, NULL) AS low_income,
    if(shown.continent = 'Africa', 'Africa', NULL) AS africa,
    if(debt_distress = 'High', 'High risk of debt distress', debt_distress) AS debt_distress,
    row_number() OVER (ORDER BY shown.gain DESC NULLS LAST, iso_code) AS rank,
    round_even(population / 1e6 * 100, 0) / 100 AS pop_annotation,
    round_even(vulnerability * 100, 0) / 100 AS pop_vulnerability,
    round_even(readiness * 100, 0) / 100 AS pop_readiness
FROM (SELECT iso_code FROM scored) LEFT JOIN shown USING (iso_code)
