WITH fifths AS (
    SELECT iso3, score,
        ((row_number() OVER (ORDER BY score, iso3) - 1) * 5 // count(*) OVER () + 1)::INT
            AS quintile
    FROM scores JOIN countries USING (iso3)
    WHERE member_path = 'resources/vulnerability/vulnerability.csv' AND score IS NOT NULL
)
SELECT quintile, count(*) AS countries_counted, min(score) AS min_score, max(score) AS max_score,
    coalesce(sum(emitted), 0) AS cumulative_co2,
    cumulative_co2 / nullif(sum(cumulative_co2) OVER (), 0) * 100 AS co2_share_pct
FROM fifths
LEFT JOIN (SELECT iso_code, sum(co2) AS emitted FROM panel GROUP BY 1) ON iso3 = iso_code
GROUP BY quintile
