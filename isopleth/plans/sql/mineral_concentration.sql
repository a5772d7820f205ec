WITH shares AS (
    SELECT mineral, unit, iso3, continent, sum(prod_2020) AS amount,
        amount / sum(amount) OVER (PARTITION BY mineral, unit) * 100 AS share
    FROM producer_lines JOIN name_matches ON country = name JOIN countries ON iso_code = iso3
    WHERE prod_2020 > 0 GROUP BY 1, 2, 3, 4
)
SELECT mineral, unit, count(*) AS producers, sum(amount)::BIGINT AS production,
    first(iso3 ORDER BY amount DESC, iso3) AS top_producer, max(share) AS top_share_pct,
    sum(if(continent = 'Africa', share, 0)) AS africa_share_pct, sum(share * share) AS concentration
FROM shares GROUP BY 1, 2
